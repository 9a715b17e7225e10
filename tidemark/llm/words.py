"""Word hashes and word shingles shared by the text-matching operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(rows: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``rows`` has such a column already."""
    taken = {c.lower() for c in rows.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased words of a text, in order (null text: no words)."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, element by element."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    rolled = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        rolled = mix(rolled + words[i : i + count])
    return np.unique(rolled)
