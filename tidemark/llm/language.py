"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import free_name

BUCKETS = 1 << 14
UNKNOWN = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed bigrams and trigrams of all texts in one array, and where each text starts."""
    parts = [np.frombuffer(f"  {t.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32) for t in texts]
    starts = np.cumsum([0] + [2 * (len(p) - 2) for p in parts])
    out = np.empty(starts[-1], dtype=np.int32)
    for part, at in zip(parts, starts):
        # ASCII characters other than letters count as spaces.
        c = np.where((part < 128) & ((part < 97) | (part > 122)), 32, part).astype(np.uint32)
        two = c[1:-1] * np.uint32(0x9E3779B1) + c[2:] * np.uint32(0x85EBCA6B)
        three = two + c[:-2] * np.uint32(0xC2B2AE35) + np.uint32(1)
        n = len(two)
        out[at : at + n] = ((two ^ (two >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)
        out[at + n : at + 2 * n] = ((three ^ (three >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)
    return out, starts[:-1]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prob: np.ndarray  # language x bucket
    log_prior: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        found, starts = grams(texts)
        scores = np.stack([np.add.reduceat(row[found], starts) for row in self.log_prob]) + self.log_prior[:, None]
        best = scores.argmax(axis=0)
        return [self.languages[i] for i in best], 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)


def fit(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel | None:
    """Count the n-grams of every text per ``lang``; None without any labelled text.

    Partitions send one summed row per language and bucket, and the model has a
    fixed number of buckets per language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), 256):
                    sums[lang] = sums.get(lang, 0) + np.bincount(grams(list(texts[at : at + 256]))[0], minlength=BUCKETS)
                docs[lang] = docs.get(lang, 0) + len(texts)
        for lang, row in sums.items():
            used = np.flatnonzero(row)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(row[used], docs[lang])})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    table = counts.pivot(index="lang", columns="bucket", values="n").reindex(columns=range(-1, BUCKETS)).fillna(0).sort_index().to_numpy(float)
    smooth = table[:, 1:] + smoothing
    return LanguageModel(tuple(sorted(counts["lang"].unique())), np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(table[:, 0] / table[:, 0].sum()))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``; texts that are null or have no letter are ``und`` with score 0.

    Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if known else []
        for at in range(0, len(lettered), 256):
            rows = lettered[at : at + 256]
            found, scores[rows] = known.predict([texts.iloc[i] for i in rows])
            for i, name in zip(rows, found):
                names[i] = name
        return pd.DataFrame({"lang_pred": names, "score": scores})

    docs = docs.drop("lang_pred", "score")
    found = free_name(docs, "_found")
    return docs.withColumn(found, predict(F.col("text"))).select(
        *[F.col(f"`{c}`") for c in docs.columns], f"{found}.lang_pred", f"{found}.score")
