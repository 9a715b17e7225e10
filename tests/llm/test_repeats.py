"""Removal of repeated passages against a brute-force count of all passages."""

from collections import Counter

import numpy as np
import pytest

from tidemark.llm import repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


def made_up_texts(seed):
    """Random texts that share passages of many lengths, with copies, edits and periodic parts."""
    rng = np.random.default_rng(seed)
    fresh = lambda n: "".join(rng.choice(list("abcdefgh é"), n))
    passages = [fresh(n) for n in (380, 399, 400, 401, 420, 700, 1500, 3000)]
    texts = [fresh(rng.integers(0, 600)) + passages[rng.integers(0, 8)] + fresh(rng.integers(0, 300)) + passages[rng.integers(0, 8)] for _ in range(40)]
    near = [passages[7][:i] + "#" + passages[7][i + 1 :] for i in range(100, 2900, 200)]
    return [*texts, *near, texts[0], texts[0], "a" * 399, "a" * 401, "ab" * 900, passages[2], None, "", " ", fresh(50), fresh(50_000)]


@pytest.mark.parametrize("chunk", [repeats.CHUNK, 1000])
def test_anchors_cover_every_passage_once(monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    data = made_up_texts(3)[-1].encode()
    starts = [s + offset for offset, _, _, _, first, last in repeats.anchored_runs(data) for a, b in zip(first, last) for s in range(a, b + 1)]
    assert starts == list(range(len(data) - repeats.LENGTH + 1))


def test_removes_exactly_the_repeated_bytes(spark):
    for seed, length in ((1, 400), (2, 64)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
        got = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
        assert [bytes(got[i].kept) for i in range(len(texts))] == brute_force(texts, length)
        for i, t in enumerate(texts):
            assert got[i].n_bytes - len(got[i].kept) == sum(s.end - s.start for s in got[i].spans)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "x" * 500), (None, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeats.remove_repeats(docs).collect()) == [0, 0]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
