"""Toxicity scores from a classifier that is trained not to react to identity terms.

A logistic regression over word presence is fitted on labelled texts. For every
training text that names a group, a counterfactual copy names another one, and
the squared change of the score between the two is part of the loss. A neutral
mention of a group therefore moves the score no more than a neutral noun does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import ScratchTables

#: Letters with their combining marks, in training and scoring alike.
WORD = regex.compile(r"[\p{L}\p{M}]+")
MAX_ROWS = 50_000

#: Nouns that name people; each set holds one neutral noun as its anchor.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "refugees"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "immigrant", "refugee"),
    ("local", "black", "white", "asian", "african", "arab", "gay", "lesbian", "transgender", "disabled"),
)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability of the toxic label; a text without words gets the intercept's."""
        get = self.weights.get
        z = self.intercept + sum(get(w, 0.0) for w in sorted(set(WORD.findall((text or "").lower()))))
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def swap_identity(words: frozenset[str], shift: int) -> frozenset[str]:
    """The same words with each identity term replaced by another term of its set."""
    out = set(words)
    for terms in IDENTITY_TERMS:
        present = [t for t in terms if t in words]
        out.difference_update(present)
        out.update(terms[(terms.index(t) + 1 + shift % (len(terms) - 1)) % len(terms)] for t in present)
    return frozenset(out)


def train(texts: list[frozenset[str]], labels: list[int], copies: list[int] | None = None,
          l2: float = 5e-5, counterfactual: float = 1.0, steps: int = 60) -> ToxicityModel:
    """Fit the classifier to texts given as sets of words, each counted ``copies`` times.

    Without both labels every score is the share of toxic texts.
    """
    y = np.array(labels, dtype=float)
    times = np.ones(len(y)) if copies is None else np.array(copies, dtype=float)
    n, toxic = float(times.sum()), float(times @ y)
    share = (toxic + 0.5) / (n + 1)
    intercept = float(np.log(share / (1 - share)))
    if not 0 < toxic < n:
        return ToxicityModel({}, intercept)
    times /= n
    vocabulary = sorted({w for words in texts for w in words} | {t for terms in IDENTITY_TERMS for t in terms})
    column = {w: i for i, w in enumerate(vocabulary)}

    def matrix(rows: list[frozenset[str]]) -> np.ndarray:
        x = np.zeros((len(rows), len(vocabulary) + 1))
        x[:, -1] = 1
        for i, words in enumerate(rows):
            x[i, [column[w] for w in words]] = 1
        return x

    x = matrix(texts)
    penalty = np.diag(np.append(np.full(len(vocabulary), l2), 0.0))
    named = [(words, swap_identity(words, i), times[i]) for i, words in enumerate(texts)]
    named = [row for row in named if row[0] != row[1]]
    if named:
        change = matrix([a for a, _, _ in named]) - matrix([b for _, b, _ in named])
        part = np.array([t for _, _, t in named])
        penalty += counterfactual * (change * (part / part.sum())[:, None]).T @ change
    w = np.append(np.zeros(len(vocabulary)), intercept)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(times @ (np.logaddexp(0, z) - y * z) + w @ penalty @ w / 2)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + penalty
        move = np.linalg.solve(curve + 1e-9 * np.eye(len(w)), x.T @ (times * (p - y)) + penalty @ w)
        scale = 1.0
        while scale > 1e-4 and loss(w - scale * move) > loss(w):
            scale /= 2
        w = w - scale * move
        if np.abs(scale * move).max() < 1e-6:
            break
    b = w[-1]
    return ToxicityModel({t: float(w[i]) for t, i in column.items() if w[i]}, float(b))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_rows`` labelled documents, drawn by id.

    Labels are drawn before they meet their texts. The draw is small enough to be
    sent to every executor, so no text is shuffled, and the result is stored.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    joined = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    return ScratchTables(docs.sparkSession, "toxicity").store(joined, "labelled")


def fit(labelled: DataFrame, max_rows: int = MAX_ROWS, max_words: int = 500, min_docs: int = 3, min_z: float = 5.0) -> ToxicityModel:
    """Train on columns ``text`` and ``toxic``; rows without a label are ignored.

    The features are the ``max_words`` words whose share of toxic texts differs
    most from the base rate, by at least ``min_z`` standard deviations, and the
    identity terms. Texts reach the trainer as their features only, folded into
    distinct sets with counts, from about ``max_rows`` rows drawn by text hash.
    """
    known = labelled.where(F.col("toxic").isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}]+")).alias("words"), F.col("toxic").cast("int").alias("toxic"))
    n, toxic = drawn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = toxic / max(1, n)
    surprise = F.abs(F.col("bad") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base) + 0.25)
    telling = (
        drawn.select(F.explode("words").alias("word"), "toxic").where("word != ''")
        .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
        .where((F.col("n") >= min_docs) & (surprise >= min_z)).orderBy(surprise.desc(), "word").limit(max_words)
    )
    features = sorted({r["word"] for r in telling.collect()} | {t for terms in IDENTITY_TERMS for t in terms})
    listed = F.array(*[F.lit(w) for w in features])
    rows = drawn.select(F.array_sort(F.array_intersect("words", listed)).alias("words"), "toxic").groupBy("words", "toxic").count().collect()
    rows = sorted((list(r["words"]), r["toxic"], r["count"]) for r in rows)
    return train([frozenset(words) for words, _, _ in rows], [label for _, label, _ in rows], [count for _, _, count in rows])


def score_texts(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the score of each whole ``text``; every other column passes through."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            yield pd.Series([known.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score(F.col("text")))
