"""Find credentials by fixed patterns and by automata inferred from known credentials.

Credentials that the patterns find label the training strings. Each kind's
strings form a prefix tree over character classes; states with statistically
compatible continuations are merged, which leaves a probabilistic automaton of
the kind's format. Other token-like strings are then scored against it, and
those that fit a format far better than running text are reported too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A value by itself: "=" only ends a token as padding, so the name in name=value stays apart.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
KINDS = ("assign", "access", "hex", "format")
END = "$"

#: Character classes: a-f, g-z, A-F, G-Z, digits, and the rest.
CLASSES = str.maketrans({chr(c): k for chars, k in (
    ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G"), ("0123456789", "0"), ("+/_.=-", "-"),
) for c in map(ord, chars)})
#: Characters in each class.
WIDTHS = {"a": 6, "g": 20, "A": 6, "G": 20, "0": 10, "-": 6}
#: Percent of the letters a to z in running text.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)))
#: Chance that ordinary words and names go on in the same kind of character, or change to one certain other kind.
STAY, CHANGE = 0.85, 0.05
#: A token must be so many times likelier as a credential than as ordinary words.
ODDS = 10


def word_likelihood(text: str) -> float:
    """Log-probability of a token as ordinary words, numbers and the marks between them."""
    total, last = 0.0, None
    for c in text:
        kind = "0" if c.isdigit() else "-" if not c.isalpha() else "A" if c.isupper() else "a"
        share = LETTERS[c.lower()] / 100 if c.isalpha() else 1 / WIDTHS[kind]
        total += math.log(share * (0.25 if last is None else STAY if kind == last else CHANGE))
        last = kind
    return total


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, in code points, leftmost first per kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class State:
    """Counts of the symbols that leave a state, and where they lead."""

    counts: Counter = field(default_factory=Counter)
    to: dict[str, int] = field(default_factory=dict)


class FormatAutomaton:
    """A probabilistic automaton learned by merging compatible prefix-tree states."""

    def __init__(self, strings: list[str], alpha: float = 0.05):
        self.states = [State()]
        for text in strings:
            at = 0
            for symbol in text.translate(CLASSES):
                self.states[at].counts[symbol] += 1
                if symbol not in self.states[at].to:
                    self.states[at].to[symbol] = len(self.states)
                    self.states.append(State())
                at = self.states[at].to[symbol]
            self.states[at].counts[END] += 1
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge()

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            x, y = (self.states[i] for i in todo.pop())
            n, m = x.counts.total(), y.counts.total()
            if not n or not m:
                continue
            bound = self.margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x.counts[s] / n - y.counts[s] / m) > bound for s in x.counts.keys() | y.counts.keys()):
                return False
            todo += [(x.to[s], y.to[s]) for s in x.to.keys() & y.to.keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            x, y = self.states[a], self.states[b]
            x.counts.update(y.counts)
            for symbol, target in y.to.items():
                if symbol in x.to:
                    todo.append((x.to[symbol], target))
                else:
                    x.to[symbol] = target

    def _merge(self) -> None:
        kept, queue = [0], [(0, s) for s in sorted(self.states[0].to)]
        while queue:
            parent, symbol = queue.pop(0)
            state = self.states[parent].to[symbol]
            if state in kept:
                continue
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                queue += [(state, s) for s in sorted(self.states[state].to)]
            else:
                self.states[parent].to[symbol] = match
                self._fold(match, state)
                queue += [(k, s) for k in kept for s in sorted(self.states[k].to) if self.states[k].to[s] not in kept and (k, s) not in queue]
        names = {k: i for i, k in enumerate(kept)}
        self.states = [State(self.states[k].counts, {s: names[t] for s, t in self.states[k].to.items()}) for k in kept]

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a string's symbols, its end included."""
        at, total = 0, 0.0
        for symbol in text.translate(CLASSES) + END:
            state = self.states[at] if at is not None else None
            seen = state.counts if state else {}
            total += math.log((seen.get(symbol, 0) + 0.01) / ((seen.total() if state else 0) + 0.07))
            at = state.to.get(symbol) if state else None
        return total / (len(text) + 1)


@dataclass(frozen=True)
class SecretModel:
    """One automaton per kind with the lowest likelihood that counts as its format."""

    formats: tuple[tuple[FormatAutomaton, float], ...] = ()

    def fits(self, token: str) -> bool:
        """Whether a token has a known format and is far likelier in it than as ordinary words."""
        within = sum(math.log(WIDTHS[c]) for c in token.translate(CLASSES))
        needed = word_likelihood(token) + within + math.log(ODDS)
        scores = ((automaton.likelihood(token), least) for automaton, least in self.formats)
        return any(score >= least and score * (len(token) + 1) >= needed for score, least in scores)

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        text = text or ""
        found = base_spans(text)
        taken = list(found)
        for m in TOKEN.finditer(text):
            token = m[0]
            if not any(c.isalpha() for c in token):
                continue
            if not any(a < m.end() and m.start() < b for a, b, _ in taken) and self.fits(token):
                found.append((m.start(), m.end(), "format"))
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _credential(text: str, span: tuple[int, int, str]) -> str:
    value = text[span[0] : span[1]]
    return ASSIGN.match(value)[2] if span[2] == "assign" else value


def train(credentials: list[tuple[str, str]], least: int = 20) -> SecretModel:
    """Learn from (kind, value) pairs; a kind with fewer than ``least`` values gives no automaton."""
    formats = []
    for kind in KINDS[:3]:
        values = sorted({v for k, v in credentials if k == kind and 16 <= len(v) <= 128})
        if len(values) >= least:
            automaton = FormatAutomaton(values)
            scores = sorted(automaton.likelihood(v) for v in values)
            formats.append((automaton, scores[len(scores) // 20]))
    return SecretModel(tuple(formats))


def fit(docs: DataFrame, max_values: int = 300) -> SecretModel:
    """Train on at most ``max_values`` credentials per kind, those of smallest hash in the corpus."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(kind, _credential(t, (a, b, kind))) for t in batch["text"] for a, b, kind in base_spans(t)}
            yield pd.DataFrame(sorted(rows), columns=["kind", "value"])

    values = docs.where("text is not null").select("text").mapInPandas(label, "kind string, value string")
    values = values.where(F.length("value").between(16, 128)).distinct().withColumn("h", F.xxhash64("value"))
    drawn = [values.where(F.col("kind") == k).orderBy("h", "value").limit(max_values) for k in KINDS[:3]]
    rows = drawn[0].union(drawn[1]).union(drawn[2]).select("kind", "value").collect()
    return train([(r["kind"], r["value"]) for r in rows])


SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, model: SecretModel, column: str = "secrets") -> DataFrame:
    """Add the spans of all secrets of each whole text (code points, end exclusive)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in known.spans(t)] for t in texts], dtype=object)

    return docs.withColumn(column, spans(F.col("text")))


def redact(docs: DataFrame, model: SecretModel, mark: str = "[REDACTED]") -> DataFrame:
    """Replace every secret in ``text`` by a mark; null texts stay null and overlapping spans get one mark."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans = shared.value.spans(text) if text else []
            parts, at = [], 0
            for a, b, _ in spans:
                if a >= at:
                    parts += [text[at:a], mark]
                at = max(at, b)
            out.append("".join(parts) + text[at:] if spans else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", clean(F.col("text")))
