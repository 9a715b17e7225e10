"""Find short benchmark items inside long documents by containment.

Items are partitioned by their number of shingles. Each partition keeps as many
minimum hashes per item as its largest member needs for the search to be
complete: an item whose shingles are missing from a document in at most a share
``1 - threshold`` shares at least one of them. Only documents that hold such a
hash are verified, by the exact share of the item's shingles they contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import SHINGLE_WORDS, free_name, shingles, word_hashes
from tidemark.session import run_folder

THRESHOLD = 0.8
#: Size of each shared membership filter; it doesn't grow with the benchmark.
FILTER_BITS = 1 << 24


def sketch_size(count: int, threshold: float = THRESHOLD) -> int:
    """Minimum hashes kept for an item of ``count`` shingles: enough for its whole size partition.

    Partitions end at powers of two.
    """
    largest = 1 << max(0, int(count - 1).bit_length())
    return min(count, int(np.floor((1 - threshold) * largest + 1e-9)) + 1)


def _membership(hashes: DataFrame) -> np.ndarray:
    """A fixed-size bit table with the position of every hash set."""
    spot = F.pmod(F.col("shingle"), F.lit(FILTER_BITS))
    rows = hashes.select(F.floor(spot / 8).cast("int").alias("cell"), F.expr(f"shiftleft(1, cast(pmod(shingle, {FILTER_BITS}) % 8 as int))").alias("bit"))
    found = rows.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    table[found["cell"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.uint8)
    return table


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = hashes.view(np.int64) % FILTER_BITS
    return (table[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1


def item_shingles(benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(item_id, shingle, n_shingles, sketched) of every item with at least five words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, words in zip(batch["item_id"], batch["words"]):
                found = shingles(words)
                yield pd.DataFrame({"item_id": item, "shingle": found.view(np.int64), "n_shingles": len(found),
                                    "sketched": np.arange(len(found)) < sketch_size(len(found), threshold)})

    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(
        F.col("item_id").isNotNull() & (F.size("words") >= SHINGLE_WORDS))
    return items.mapInPandas(cut, "item_id long, shingle long, n_shingles long, sketched boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document text and item it contains: doc_id, text_key, item_id, containment.

    ``text_key`` is the hash of the text, for tables that repeat an id. Items
    shorter than five words match nothing; null texts contain nothing.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    item_shingles(benchmark, threshold).distinct().write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    shared = spark.sparkContext.broadcast((_membership(items.where("sketched")), _membership(items)))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketched, every = shared.value
        for batch in batches:
            for doc, key, words in zip(batch["doc_id"], batch["text_key"], batch["words"]):
                found = shingles(words)
                if len(found) and _in_table(sketched, found).any():
                    hits = found[_in_table(every, found)].view(np.int64)
                    yield pd.DataFrame({"doc_id": pd.array([doc] * len(hits), dtype="Int64"), "text_key": key, "shingle": hits})

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_hashes(F.col("text")).alias("words"))
    hits = texts.where(F.size("words") >= SHINGLE_WORDS).mapInPandas(probe, "doc_id long, text_key long, shingle long")
    return (
        hits.distinct().join(items, "shingle").groupBy("doc_id", "text_key", "item_id")
        .agg((F.count("*") / F.first("n_shingles")).alias("containment"), F.max("sketched").alias("candidate"))
        .where(F.col("candidate") & (F.col("containment") >= threshold)).drop("candidate")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns. Null and empty texts stay.

    The leaks are written first, so that Spark knows how few they are before it
    plans the join with the whole texts.
    """
    leak_id, leak_key = free_name(docs, "_leak_id"), free_name(docs, "_leak_key")
    path = f"{run_folder(docs.sparkSession, 'leaks')}/found"
    find_leaks(docs, benchmark, threshold).select(
        F.col("doc_id").alias(leak_id), F.col("text_key").alias(leak_key)).distinct().write.parquet(path)
    leaks = docs.sparkSession.read.parquet(path)
    same = F.col(leak_id).eqNullSafe(F.col("doc_id")) & (F.col(leak_key) == F.xxhash64("text"))
    return docs.join(leaks, same, "left_anti")
