"""Removal of earlier passages against a table of all windows, on made-up texts."""

import re

import numpy as np
import pytest

from tidemark.llm.passages import COVERS, remove_earlier_passages


def remove_by_table(rows, window):
    split = [(2**63 if i is None else i, re.findall("[^ \t-\r]+", t or "")) for i, t in rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_rows(seed):
    """Texts with shared passages of many lengths at all offsets, copies, periodic parts and odd rows."""
    rng = np.random.default_rng(seed)
    fresh = lambda n: [f"w{x}" for x in rng.integers(0, 3000, n)]
    passages = [fresh(n) for n in (11, 12, 13, 14, 20, 35, 90)]
    texts = []
    for _ in range(80):
        parts = [w for _ in range(3) for w in [*fresh(rng.integers(0, 30)), *passages[rng.integers(0, 7)]]]
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3], texts[5].replace(" ", "\n\t"), "a " * 40, "a " * 12, "a b " * 30, None, "", " \n", "É é " * 20, " ".join(fresh(30_000)) + " " + texts[7]]
    ids = rng.permutation(len(texts)).tolist()
    rows = list(zip(ids, texts))
    return [*rows, rows[0], (rows[1][0], texts[2]), (None, texts[4]), (None, texts[4] + " end")]


def test_covers_reach_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [13, 30])
def test_removes_exactly_what_is_earlier(spark, window):
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, starts string")
    got = remove_earlier_passages(docs, window).collect()
    want = remove_by_table(rows, window)
    order = lambda items: sorted(items, key=str)
    assert order((r.doc_id, r.n_words, r.kept) for r in got) == order((i, *w) for (i, _), w in zip(rows, want))
    for r in got:
        assert r.n_words - len(r.kept.split(" ") if r.kept else []) == sum(s.end - s.start for s in r.spans)


def test_empty_table(spark):
    assert remove_earlier_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
