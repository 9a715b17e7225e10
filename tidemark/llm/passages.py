"""Removal of word passages that an earlier document already holds.

Comparing every window of words is avoided with a difference cover: a few places
modulo a period, chosen so that any two texts that share a window have a cover
place at the same distance into it. Only short anchors at these places are
compared across all documents. Windows around an anchor that two documents share
are then compared whole, which extends the match word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import ScratchTables
from tidemark.llm.words import mix

WINDOW = 13
#: Places whose differences cover every residue of the period.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27)}
#: Odd factors of the two window hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _cover(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least half a window."""
    fitting = [period for period in COVERS if 2 * period <= window + 1]
    if not fitting:
        raise ValueError("a window needs at least 5 words")
    return max(fitting), COVERS[max(fitting)]


@lru_cache(maxsize=16)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, dtype=np.uint64))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the values from each start to its end, taken from running sums of a polynomial in ``base`` (odd)."""
    size = 1 << max(10, len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), size)[starts])


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words as they stand, in order."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    return _runs(_BYTES[data], edges[::2], edges[1::2], BASES[0])


def anchors(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places of the cover and the hashes of the anchors there."""
    period, cover = _cover(window)
    size = window - period + 1
    places = np.arange(max(0, len(words) - size + 1))
    places = places[np.isin(places % period, cover)]
    return places, _runs(words, places, places + size, BASES[0])


def _anchor_sets(window: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(text) for text in batch["text"]]
            found = [np.unique(anchors(w, window)[1]).view(np.int64) if len(w) >= window else None for w in words]
            yield batch.drop(columns="text").assign(anchors=found).dropna(subset="anchors")

    return run


def _windows(window: int) -> Callable:
    """All windows around shared anchors, each with 96 bits of hashes, so that chance hits don't count."""
    period, _ = _cover(window)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, high, low = [], [], []
            for text, shared in zip(batch["text"], batch["shared"]):
                words = word_hashes(text)
                places, hashes = anchors(words, window)
                places = places[np.isin(hashes, np.asarray(shared).view(np.uint64))]
                near = np.zeros(len(words) + period, dtype=bool)
                for back in range(period):
                    near[places - back + period] = True
                at = np.flatnonzero(near[period : max(0, len(words) - window + 1) + period])
                starts.append(at)
                high.append(_runs(words, at, at + window, BASES[0]).view(np.int64))
                low.append((_runs(words, at, at + window, BASES[1]) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            count = [len(s) for s in starts]
            columns = {k: np.repeat(batch[k].to_numpy(), count) for k in ("doc", "text_key")}
            joined = {k: np.concatenate(v) if v else [] for k, v in (("start", starts), ("high", high), ("low", low))}
            yield pd.DataFrame(columns | joined)

    return run


def earlier_windows(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is repeated in ``rows`` (doc, text_key, text): ``copied`` texts and ``starts`` of windows.

    A text that a smaller ``doc`` holds as a whole is ``copied`` and gets no starts.
    """
    tables = ScratchTables(rows.sparkSession, "passages")
    long = rows.select("doc", "text_key", F.md5("text").alias("digest"), "text").where(F.octet_length("text") >= 2 * window - 1)
    marks = tables.store(long.mapInPandas(_anchor_sets(window), "doc long, text_key long, digest string, anchors array<long>"), "anchors")
    firsts = marks.groupBy("digest").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high")
    copies = tables.store(marks.select("doc", "text_key", "digest").join(firsts, "digest").where("doc != low").select("doc", "text_key").distinct(), "copies")

    places = marks.join(copies, ["doc", "text_key"], "left_anti").select("doc", F.explode("anchors").alias("anchor"))
    shared = tables.store(places.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high").select("anchor"), "shared")
    suspects = tables.store(places.join(shared, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("shared")), "suspects")
    tables.drop("anchors", "shared")

    near = rows.where(F.octet_length("text") >= 2 * window - 1).join(suspects, "doc").select("doc", "text_key", "text", "shared")
    windows = tables.store(near.mapInPandas(_windows(window), "doc long, text_key long, start int, high long, low int"), "windows")
    tables.drop("suspects")
    first = windows.groupBy("high", "low").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last").drop("last")
    again = windows.join(first, ["high", "low"]).where("doc != first").groupBy("doc", "text_key").agg(F.collect_set("start").alias("starts"))
    again = tables.store(again.join(copies, ["doc", "text_key"], "left_anti"), "starts")
    tables.drop("windows")
    return again.select("doc", "text_key", F.lit(False).alias("copied"), "starts").union(
        copies.select("doc", "text_key", F.lit(True), F.lit(None).cast("array<int>")))


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as ``doc_id``, ``n_words``, ``spans`` and ``kept``.

    A word goes if a run of ``window`` words around it also stands in a document
    with a smaller id. ``spans`` are the removed ranges of words, in order and apart,
    and ``kept`` the remaining words joined by spaces. All is judged on the texts as
    they came. A null text has no words. Ids are whole numbers; null is the largest,
    and rows with one id never remove from each other. Further columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, spans, kept = [], [], []
            for text, copied, starts in zip(batch["text"], batch["copied"], batch["starts"]):
                words = WORD.findall(text)
                # Openings minus closings of windows before a word tell whether one covers it.
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                if copied is True:
                    edges[0] = 1
                elif starts is not None:
                    edges[starts] += 1
                    edges[np.asarray(starts) + window] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())])
                kept.append(" ".join(w for w, out in zip(words, gone) if not out) if len(turns) else " ".join(words))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "spans": spans, "kept": kept})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                       F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = rows.join(earlier_windows(rows.drop("doc_id"), window), ["doc", "text_key"], "left").select("doc_id", "text", "copied", "starts")
    done = found.mapInPandas(cut, "doc_id string, n_words long, spans array<struct<start:long,end:long>>, kept string")
    return done.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
