"""Removal of long passages that occur more than once, byte by byte.

A passage counts as repeated if its ``LENGTH`` bytes start at another place too.
Candidates come from a family of suffix tables: every text gives the suffixes that
start at its anchors, each table holds them ordered by the digest of their first
bytes, a new batch is merge-joined with the tables already there, and tables of
equal level are merged, so that a suffix is rewritten only a logarithmic number of
times. Anchors depend on the bytes around them alone; two equal passages therefore
always share one. The exact extent of each match is then settled by comparing
blocks of neighbouring passages, and single passages only where a block is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix
from tidemark.session import run_folder

LENGTH = 400
BATCHES = 4
#: Passage starts that are compared together.
BLOCK = 32
#: Bytes hashed at once; bounds the memory for one long text.
CHUNK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Hashes:
    """Hashes of any substring of some bytes, from one pass over them."""

    forward, backward = _powers(_BASE, 1), _powers(_BASE, 1)

    def __init__(self, data: bytes):
        count = len(data) + 1
        if count > len(self.forward):
            size = max(count, 2 * len(self.forward))
            _Hashes.forward, _Hashes.backward = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(count, dtype=np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, dtype=np.uint8)] * self.forward[: count - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.backward[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, _Hashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of passage starts that share an anchor, chunk by chunk.

    Yields the chunk's offset and hashes, then for each run the anchor's digest,
    its position, and the first and last start, all relative to the chunk. The
    anchor of a passage is its half-length substring with the lowest digest, the
    leftmost of equals.
    """
    half = length // 2
    for offset in range(0, len(data) - length + 1, CHUNK):
        part = data[max(0, offset - length) : offset + CHUNK + 2 * length]
        lead = min(offset, length)
        hashes = _Hashes(part)
        at = np.arange(len(part) - half + 1)
        digests = hashes.of(at, at + half)
        ranked = (digests >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
        anchor = (_lowest(ranked, length - half + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        anchor = anchor[lead : lead + CHUNK]
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        yield offset - lead, hashes, digests[anchor[first]], anchor[first], first + lead, last + lead


def _frame(columns: dict[str, list[np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in columns.items()})


def _suffixes(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"text_key": [], "anchor": [], "again": []}
            for key, data in zip(batch["text_key"], batch["data"]):
                found = {}
                for offset, _, digest, place, _, _ in anchored_runs(data, length):
                    found |= dict(zip((place + offset).tolist(), digest.view(np.int64).tolist()))
                anchors, counts = np.unique(np.array(list(found.values()), dtype=np.int64), return_counts=True)
                out["text_key"].append(np.full(len(anchors), key, dtype=np.int64))
                out["anchor"].append(anchors)
                out["again"].append((counts > 1).astype(np.int64))
            yield _frame(out)

    return run


def shared_anchors(suffixes: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``anchor`` digests that occur at two places or more, found batch by batch.

    ``suffixes`` has text_key, anchor and again (1: twice in the same text).
    """
    spark = suffixes.sparkSession
    folder = run_folder(spark, "suffix-tables")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        table = rows.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("again").alias("again"))
        table.sortWithinPartitions("anchor").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    family: list[tuple[int, DataFrame]] = []
    shared = []
    for number in range(batches):
        batch = suffixes.where(F.pmod("text_key", F.lit(batches)) == number)
        table = stored(batch.select("anchor", F.col("text_key").alias("low"), F.col("text_key").alias("high"), "again"), f"batch-{number}")
        shared.append(table.where("low != high or again = 1").select("anchor"))
        shared += [table.select("anchor").join(older.select("anchor"), "anchor") for _, older in family]
        level = 0
        while family and family[-1][0] == level:
            table = stored(table.union(family.pop()[1]), f"batch-{number}-level-{level + 1}")
            level += 1
        family.append((level, table))
    found = shared[0]
    for more in shared[1:]:
        found = found.union(more)
    return found.distinct()


def _blocks(length: int):
    """Blocks of starts around the shared anchors, each with the digests of all its bytes and of those that every passage in it has."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {k: [] for k in ("text_key", "place", "block", "core", "whole")}
            for key, data, anchors in zip(batch["text_key"], batch["data"], batch["anchors"]):
                wanted = np.asarray(anchors, dtype=np.int64).view(np.uint64)
                for offset, hashes, digest, place, first, last in anchored_runs(data, length):
                    pick = np.isin(digest, wanted)
                    digest, place, first, last = digest[pick], place[pick], first[pick], last[pick]
                    low, high = (place - last) // BLOCK, (place - first) // BLOCK
                    count = high - low + 1
                    run_of = np.repeat(np.arange(len(place)), count)
                    block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[run_of]
                    near = place[run_of] - block * BLOCK
                    far = near - BLOCK + 1
                    # A passage starts between far and near; those beyond the text's ends make the block one of its own.
                    inside = (far >= 0) & (near + length < len(hashes.sums))
                    own = mix(mix(np.array([key], dtype=np.int64).view(np.uint64)) + (place[run_of] + offset).astype(np.uint64) * np.uint64(64) + block.astype(np.uint64))
                    salt = digest[run_of] + block.astype(np.uint64)
                    out["core"].append(mix(salt + hashes.of(near, far + length)).view(np.int64))
                    whole = hashes.of(np.where(inside, far, 0), np.where(inside, near + length, 0))
                    out["whole"].append(np.where(inside, mix(salt + whole), own).view(np.int64))
                    out["text_key"].append(np.full(len(block), key, dtype=np.int64))
                    out["place"].append(place[run_of] + offset)
                    out["block"].append(block)
            yield _frame(out)

    return run


def _passages(length: int):
    """Every passage of the listed blocks with its digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"text_key": [], "start": [], "digest": []}
            for key, data, blocks in zip(batch["text_key"], batch["data"], batch["blocks"]):
                wanted = np.sort(np.asarray(blocks, dtype=np.int64))
                for offset, hashes, digest, place, first, last in anchored_runs(data, length):
                    count = last - first + 1
                    run_of = np.repeat(np.arange(len(place)), count)
                    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[run_of]
                    pick = np.isin((place[run_of] + offset) * 64 + (place[run_of] - start) // BLOCK, wanted)
                    start, run_of = start[pick], run_of[pick]
                    out["text_key"].append(np.full(len(start), key, dtype=np.int64))
                    out["start"].append(start + offset)
                    out["digest"].append(mix(digest[run_of] + hashes.of(start, start + length)).view(np.int64))
            yield _frame(out)

    return run


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``text_key``, ``copied`` and ``spans`` of each distinct text with repeated bytes.

    ``copied`` is true for a text of several rows, which is repeated as a whole;
    ``spans`` (start, end; may overlap) lists what else occurs at two places.
    """
    if not 2 * BLOCK <= length <= 56 * BLOCK:
        raise ValueError(f"length must be from {2 * BLOCK} to {56 * BLOCK}")
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    long = docs.where(F.octet_length("text") >= length).select(_text_key().alias("text_key"), F.col("text").cast("binary").alias("data"))
    suffixes = stored(long.mapInPandas(_suffixes(length), "text_key long, anchor long, again long"), "suffixes")
    suspects = suffixes.join(shared_anchors(suffixes), "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    texts = long.groupBy("text_key").agg(F.first("data").alias("data"), F.count("*").alias("rows"))
    texts = stored(texts.join(suspects, "text_key", "left").where("rows > 1 or anchors is not null")
                   .withColumn("data", F.when(F.col("anchors").isNotNull(), F.col("data"))), "texts")
    partly = texts.where("anchors is not null")

    blocks = stored(partly.select("text_key", "data", "anchors").mapInPandas(
        _blocks(length), "text_key long, place long, block long, core long, whole long"), "blocks")
    blocks = blocks.withColumn("at", F.xxhash64("text_key", "place"))
    wholes = stored(blocks.groupBy("core", "whole").agg(F.min("at").alias("low"), F.max("at").alias("high")), "wholes")
    cores = wholes.groupBy("core").agg((F.min("whole") != F.max("whole")).alias("mixed"))
    # A block that repeats whole needs no closer look, but one of its copies stands for it against other blocks.
    judged = wholes.join(cores, "core").where("mixed or low != high")
    judged = stored(blocks.join(judged, ["core", "whole"]).where("low != high or at = low").select(
        "text_key", "place", "block", (F.col("low") != F.col("high")).alias("repeated"), (F.col("mixed") & (F.col("at") == F.col("low"))).alias("open")), "judged")
    near = F.col("place") - F.col("block") * BLOCK
    in_blocks = judged.where("repeated").select("text_key", (near - BLOCK + 1).alias("start"), (near + length).alias("end"))

    opened = judged.where("open").groupBy("text_key").agg(F.collect_set(F.col("place") * 64 + F.col("block")).alias("blocks"))
    passages = stored(partly.select("text_key", "data").join(opened, "text_key").mapInPandas(
        _passages(length), "text_key long, start long, digest long"), "passages")
    at = F.xxhash64("text_key", "start")
    twice = passages.groupBy("digest").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low != high").select("digest")
    alone = passages.join(twice, "digest").select("text_key", "start", (F.col("start") + length).alias("end"))

    spans = in_blocks.union(alone).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.select("text_key", (F.col("rows") > 1).alias("copied")).join(spans, "text_key", "left").where("copied or spans is not null")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the removed byte ranges, apart from each other and in order, and
    ``kept`` the remaining bytes. All occurrences go, the first one too. A null text
    counts as empty; texts shorter than ``length`` stay whole. Rows may repeat and
    ids may be null; further columns are ignored. Texts with equal 64-bit hashes
    count as copies.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for data, copied, found in zip(batch["data"], batch["copied"], batch["spans"]):
                ranges = [(0, len(data))] if copied is True else sorted((s["start"], s["end"]) for s in found) if found is not None else []
                merged: list[list[int]] = []
                for start, end in ranges:
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(e for span in merged for e in span), len(data)]
                spans.append([{"start": s, "end": e} for s, e in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(d) for d in batch["data"]], "spans": spans, "kept": kept})

    rows = docs.select("doc_id", _text_key().alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    joined = rows.join(repeated_spans(docs, length), "text_key", "left").select("doc_id", "data", "copied", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInPandas(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
