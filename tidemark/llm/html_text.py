"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their path of open tags. The letters and punctuation
of all nodes on one path give the path's ratio; ratios are smoothed along the
tree, so that a short heading or list gains from the paragraphs
beside it. Every block whose score passes the page's threshold is main text; a
declared article or main part raises the score. What marks itself as navigation,
notice, advert, form or comments is left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("""script style noscript template head title nav header footer aside form button select textarea
iframe svg canvas object audio video dialog menu""".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr br""".split())
#: Words of class, id and role attributes that mark parts beside the article.
MARKED = re.compile(r"""(?<![a-z])(ads?|adverts?|advertisement|sponsor(ed)?|promo|banner|nav|navigation|navbar|menu|breadcrumbs?|
sidebar|side-bar|footer|header|masthead|comments?|disqus|repl(y|ies)|cookies?|consent|notice|popup|modal|newsletter|subscribe|
share|sharing|social|related|recommended|contentinfo|complementary|search)(?![a-z])""", re.VERBOSE)
CLOSES_P = frozenset("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main
menu nav ol p pre section table ul""".split())
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset(("ul", "ol", "dl", "table", "select"))
#: Elements that a stray end tag or an unclosed paragraph never closes.
SCOPES = frozenset(("html", "body", "article", "main", "section", "div", "td", "th", "table", "aside", "nav", "footer", "header", "form"))
PUNCTUATION = frozenset(".,;:!?…。，、")
SPACE = re.compile(r"\s+")
#: Factors of the score within these elements.
DECLARED = {"article": 4.0, "main": 2.0}
#: Parts of lists and tables; their texts belong to the element around the whole list.
LISTED = LISTS | ITEMS.keys() | {"thead", "tbody", "tfoot"}


class _Page(HTMLParser):
    """Collects text blocks with the path of elements they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, left out, element number
        self.blocks: list[tuple[tuple[tuple[str, int], ...], list[str]]] = []
        self.elements = 0
        self.fresh = True

    def _close_to(self, tags: tuple[str, ...], stop: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.fresh = True
        if tag == "br":
            self._text(" ")
        if tag in CLOSES_P:
            self._close_to(("p",), SCOPES)
        if tag in ITEMS:
            self._close_to(ITEMS[tag], LISTS)
        if tag == "body":
            self._close_to(("head",), frozenset())
        if tag in VOID:
            return
        marks = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        out = tag in SKIPPED or hidden or bool(marks and tag not in ("html", "body", "article", "main") and MARKED.search(marks))
        self.elements += 1
        self.open.append((tag, out or bool(self.open and self.open[-1][1]), self.elements))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        self._close_to((tag,), frozenset() if tag in SCOPES or tag in SKIPPED else SCOPES)

    def _text(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        if self.fresh or not self.blocks:
            path = tuple((tag, n) for tag, _, n in self.open if tag not in INLINE)
            self.blocks.append((path, []))
            self.fresh = False
        self.blocks[-1][1].append(data)

    def handle_data(self, data: str) -> None:
        self._text(data)


def block_scores(blocks: list[tuple[tuple[tuple[str, int], ...], str]]) -> np.ndarray:
    """Score of each block: the geometric mean of its tag path's text and punctuation per node, smoothed within the element around it."""
    length: dict = defaultdict(int)
    marks: dict = defaultdict(int)
    nodes: dict = defaultdict(int)
    paths = [tuple(tag for tag, _ in path) for path, _ in blocks]
    for path, (_, text) in zip(paths, blocks):
        length[path] += len(text)
        marks[path] += sum(c in PUNCTUATION for c in text)
        nodes[path] += 1
    ratio = np.sqrt([length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p in paths])
    around, weight, total = [], defaultdict(int), defaultdict(float)
    for (path, text), value in zip(blocks, ratio):
        end = len(path) - 1
        while end > 0 and path[end - 1][0] in LISTED:
            end -= 1
        around.append(path[: max(end, 0)])
        weight[around[-1]] += len(text)
        total[around[-1]] += value * len(text)
    return (ratio + [total[a] / weight[a] for a in around]) / 2


def main_text(html: str | None) -> str:
    """The main blocks in page order, one per line; "" for a page without text.

    The threshold is the standard deviation of the page's scores, before declared parts raise them.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    blocks = [(path, SPACE.sub(" ", "".join(parts)).strip()) for path, parts in page.blocks]
    blocks = [(path, text) for path, text in blocks if text]
    if not blocks:
        return ""
    score = block_scores(blocks)
    bonus = [max((DECLARED.get(tag, 1.0) for tag, _ in path), default=1.0) for path, _ in blocks]
    return "\n".join(text for (_, text), passes in zip(blocks, score * bonus >= score.std()) if passes)


def extract_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of each whole page; every other column passes through."""

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in batch], dtype=object)

    return pages.withColumn(column, extract(F.col(html)))
