"""Phrase mining against a plain count of all phrases in made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np

from tidemark.llm.phrases import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def count_all(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        known = {p: n for p, n in f.items() if 1 < len(p) and n >= least}
        inside = {p[i:j] for p, n in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in known.items():
            if p not in inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return out


def test_equals_a_plain_count(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["The", "of", "É", "new", "york", "times", "a b", "x-y", "ÉT", "end"]
    rows = []
    for n in range(120):
        words = rng.choice(vocabulary, 60, p=[0.3, 0.2] + [0.0625] * 8)
        gaps = rng.choice([" ", "  ", "\t", ". ", ",", "\n", " ; "], 60, p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])
        rows.append(("".join(w + g for w, g in zip(words, gaps)) + " New York Times", ["en", "fr", None][n % 3]))
    rows += [(None, "en"), ("", None), (" .!? ", "fr"), ("again " * 20_000, "en"), *rows[:10]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, id long")
    for top in (2000, 5):
        assert sorted(map(tuple, collocations(docs, top, 10).collect())) == sorted(count_all(rows, 10, top))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
