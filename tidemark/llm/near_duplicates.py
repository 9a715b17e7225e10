"""Near-duplicate classes from sparse weighted MinHash signatures made with darts.

Each element of a weighted set owns a strip as wide as its weight. Hashed darts
fall on the strips at random heights; every dart belongs to one signature
coordinate, and the lowest dart of each coordinate is kept. Two sets agree in a
coordinate with a probability equal to their weighted Jaccard similarity.
Documents that agree in a band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.scratch import ScratchTables
from tidemark.llm.words import free_name, mix, shingles, word_hashes

BANDS, ROWS = 20, 5
THRESHOLD = 0.8
#: Rank layers double in height: [0, 1/32), [1/32, 1/16), ...
FIRST_LAYER = 2.0**-5
SALTS = 16
#: Bits of each signature coordinate that a text's sketch keeps, 16 coordinates to a number.
SKETCH_BITS, SKETCHED = 4, -(-BANDS * ROWS // 16)
#: Pairs whose sketches differ in more of the 100 coordinates aren't compared. At a
#: similarity of 0.8, 19 differ on average; more than 35 do in about 1 pair of 50,000.
SKETCH_MISSES = 35
#: A bucket with more texts is split into parts of about this size for its joins.
PART = 256
#: Buckets of so many texts have all their pairs compared once each text has met two leaders.
MET = 3
#: Words of the texts that are signed at once; a longer text is signed alone.
TOGETHER = 50_000


@lru_cache(maxsize=256)
def _dart_counts(area: float) -> np.ndarray:
    """Cumulative Poisson probabilities for the number of darts on an area."""
    terms = [np.exp(-area)]
    while len(terms) < area + 12 * np.sqrt(area) + 12:
        terms.append(terms[-1] * area / len(terms))
    return np.cumsum(terms)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def signatures(sets: list[np.ndarray], size: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """Dart signatures of weighted sets, one row each (weights default to 1).

    Elements are distinct hashes and no set is empty. Weights above 1 use further
    unit strips of the same element, and a dart counts only if it falls within the
    weight, so partial weights are exact. All sets are treated at once, layer by layer.
    """
    strips = np.concatenate(sets)
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    width = np.ones(len(strips))
    if weights is not None:
        weight = np.concatenate(weights)
        whole = np.maximum(1, np.ceil(weight)).astype(np.int64)
        strip = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
        strips = np.where(strip == 0, np.repeat(strips, whole), mix(np.repeat(strips, whole) + mix(strip.astype(np.uint64))))
        member = np.repeat(member, whole)
        width = np.minimum(1.0, np.repeat(weight, whole) - strip)
    wanted = (size * np.log(size) + 2 * size) / np.bincount(member, width, len(sets))
    low, high, layer = 0.0, FIRST_LAYER, 0
    best = np.full((len(sets), size), np.inf)
    value = np.zeros((len(sets), size), dtype=np.uint64)
    while len(strips):
        cell = mix(strips + mix(np.array([layer + 1], dtype=np.uint64)))
        darts = np.searchsorted(_dart_counts(high - low), _unit(cell))
        owner = np.repeat(np.arange(len(strips)), darts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell[owner] + mix(nth.astype(np.uint64) + np.uint64(77)))
        if weights is not None:
            within = _unit(mix(dart + np.uint64(3))) < width[owner]
            dart, owner = dart[within], owner[within]
        rank = low + (high - low) * _unit(mix(dart + np.uint64(1)))
        place = member[owner] * size + (dart % np.uint64(size)).astype(np.int64)
        # Darts of this layer lie above all earlier ones, so only empty coordinates take one.
        empty = np.isinf(best.ravel()[place])
        place, rank, dart = place[empty], rank[empty], dart[empty]
        order = np.argsort(-rank, kind="stable")
        best.ravel()[place[order]], value.ravel()[place[order]] = rank[order], dart[order]
        going = ~((high >= wanted) & np.isfinite(best).all(axis=1))[member]
        strips, member, width = strips[going], member[going], width[going]
        low, high, layer = high, high * 2, layer + 1
    return value


def signature(elements: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Dart signature of one weighted set."""
    return signatures([elements], size, None if weights is None else [weights])[0]


def band_keys(values: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key for each signature and band."""
    values = values.reshape(len(values), bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(values), 1))
    for i in range(rows):
        keys = mix(keys + values[:, :, i])
    return keys.view(np.int64)


def sketches(values: np.ndarray) -> np.ndarray:
    """The top bits of every coordinate of each signature, packed into a few numbers."""
    # The low bits of a dart name its coordinate, so they are the same in all texts.
    top = np.zeros((len(values), SKETCHED * 16), dtype=np.uint64)
    top[:, : values.shape[1]] = values >> np.uint64(64 - SKETCH_BITS)
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(SKETCH_BITS)
    return np.bitwise_or.reduce(top.reshape(len(values), SKETCHED, 16) << shifts, axis=2).view(np.int64)


def _misses(left: str, right: str) -> Column:
    """Coordinates in which two sketches differ."""
    total = F.lit(0)
    for i in range(SKETCHED):
        apart = F.get(F.col(left), F.lit(i)).bitwiseXOR(F.get(F.col(right), F.lit(i)))
        pairs = apart.bitwiseOR(F.shiftrightunsigned(apart, 1))
        total = total + F.bit_count(pairs.bitwiseOR(F.shiftrightunsigned(pairs, 2)).bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _row_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _open_buckets(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of buckets that hold several classes, with the bucket's size and its pairs of different classes."""
    known = [c for c in ("bucket", "text_key", "size", "sketch") if c in banded.columns]
    labelled = banded.select(*known).join(classes, "text_key", "left").select(
        *known, F.coalesce("class", "text_key").alias("class"), F.coalesce("degree", F.lit(0)).alias("degree"))
    count = F.col("count")
    buckets = labelled.groupBy("bucket", "class").count().groupBy("bucket").agg(
        F.sum(count).alias("n"), ((F.sum(count) * F.sum(count) - F.sum(count * count)) / 2).alias("pairs"))
    return labelled.join(buckets.where("pairs > 0"), "bucket")


def _open_pairs(banded: DataFrame, turn: int, every: bool, threshold: float, misses: int | None) -> DataFrame:
    """Pairs (text_key, leader) of different classes in one bucket: every such pair, or those with its two leaders.

    Sets whose sizes differ too much for the threshold are no pair, nor are those
    whose sketches differ in more than ``misses`` coordinates, if given.
    """
    parts = F.ceil(F.col("n") / PART).cast("int")
    me = F.struct("text_key", "class", "size", "sketch")
    once = F.col("text_key") < F.col("led.text_key")
    if every:
        led = banded.select("bucket", parts.alias("parts"), me.alias("led"))
    else:
        drawn = F.xxhash64("text_key", "bucket", F.lit(turn))
        led = banded.groupBy("bucket").agg(
            F.max(parts).alias("parts"), F.array(F.min_by(me, drawn), F.max_by(me, F.struct("degree", drawn))).alias("leaders"))
        led = led.select("bucket", "parts", F.explode(F.array_distinct("leaders")).alias("led"), F.col("leaders.text_key").alias("keys"))
        # The two leaders of a bucket meet once.
        once = once | ~F.array_contains("keys", F.col("text_key"))
    led = led.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("salt"), "led", *([] if every else ["keys"]))
    alike = F.least("size", "led.size") / F.greatest("size", "led.size") >= threshold
    if misses is not None:
        alike = alike & (_misses("sketch", "led.sketch") <= misses)
    return (
        banded.withColumn("salt", F.pmod(F.xxhash64("text_key"), parts).cast("int"))
        .join(led, ["bucket", "salt"]).where((F.col("class") != F.col("led.class")) & alike & once)
        .select("text_key", F.col("led.text_key").alias("leader")).distinct()
    )


def _shingle_sets(hashed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key`` and ``set``, the shingles, of the wanted texts."""

    @F.pandas_udf("array<long>")
    def shingled(words: pd.Series) -> pd.Series:
        return pd.Series([shingles(w).view(np.int64) for w in words], dtype=object)

    texts = hashed.join(wanted.select("text_key").distinct(), "text_key", "left_semi").groupBy("text_key").agg(F.first("words").alias("words"))
    return texts.select("text_key", shingled("words").alias("set"))


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) for the pairs whose exact similarity reaches the threshold."""

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common / (len(a) + len(b) - common))
        return pd.Series(out, dtype="float64")

    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("text_key"), F.lit(SALTS)).cast("int"))
    led = salted.select("leader", "salt").distinct().join(
        texts.select(F.col("text_key").alias("leader"), F.col("set").alias("leader_set")), "leader")
    return (
        salted.join(texts, "text_key").join(led, ["leader", "salt"])
        .where(jaccard("set", "leader_set") >= threshold)
        .select(F.col("text_key").alias("a"), F.col("leader").alias("b"))
    )


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, misses: int | None = SKETCH_MISSES) -> DataFrame:
    """One row per input row: ``doc_id``, ``row_key``, ``text_key`` and ``class_id``.

    ``row_key`` is the hash of the text as it stands, ``text_key`` that of its words,
    and ``class_id`` the smallest text key of the class it belongs to. Texts without words are equal only if they are
    the same text. Copies are folded first, so a text that occurs a million times
    is compared once. Two texts that share a bucket are compared unless other links
    already put them in one class, or their signatures show that they can't be similar
    enough (``misses``; None compares them all). At first, and while many such pairs are left,
    every text meets only two leaders of its bucket, one drawn anew and one with the most links so far,
    which joins large groups in few comparisons; then all pairs that are left are compared.
    """
    spark = docs.sparkSession
    words = word_hashes(F.col("text"))
    tables = ScratchTables(spark, "near_duplicates")
    hashed = docs.select("doc_id", "text", words.alias("words"))
    key = F.when(F.size("words") > 0, F.xxhash64("words")).otherwise(F.xxhash64(F.coalesce("text", F.lit("")), F.lit(1)))
    hashed = hashed.select("doc_id", _row_key().alias("row_key"), key.alias("text_key"), "words")
    members = tables.store(hashed.select("doc_id", "row_key", "text_key"), "members")
    hashed = hashed.select("text_key", "words")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = batch.drop_duplicates("text_key")
            for _, part in seen.groupby(seen["words"].str.len().cumsum() // TOGETHER):
                sets = [shingles(w) for w in part["words"]]
                values = signatures(sets, BANDS * ROWS)
                # One row of each text carries its sketch.
                first = [x for sketch in sketches(values) for x in (sketch, *[None] * (BANDS - 1))]
                yield pd.DataFrame({"text_key": np.repeat(part["text_key"].to_numpy(), BANDS), "bucket": band_keys(values).ravel(),
                                    "size": np.repeat([len(s) for s in sets], BANDS), "sketch": pd.Series(first, dtype=object)})

    signed = hashed.where(F.size("words") > 0).mapInPandas(sign, "text_key long, bucket long, size long, sketch array<long>")
    banded = tables.store(signed.distinct(), "bands")
    few = banded.count()
    sketched = banded.where("sketch IS NOT NULL").select("text_key", "sketch").dropDuplicates(["text_key"])
    banded = banded.drop("sketch")
    classes = spark.createDataFrame([], "text_key long, class long, degree long")
    links, turn, before = None, 0, 0.0
    while True:
        turn += 1
        open_rows = _open_buckets(banded, classes)
        if turn == 1:
            # Only texts that share a bucket with others carry their sketch along.
            open_rows = open_rows.join(sketched, "text_key")
        elif turn == 2:
            open_rows = open_rows.where(F.col("n") > MET)
        banded = tables.store(open_rows, f"open_{turn}")
        tables.drop("bands" if turn == 1 else f"open_{turn - 1}")
        left = banded.agg(F.sum(F.col("pairs") / F.col("n"))).first()[0]
        if not left:
            break
        if turn == 1:
            # Later turns compare no other texts than the first.
            texts = tables.store(_shingle_sets(hashed, banded), "texts")
        last = turn > 1 and (left <= few or (turn > 2 and left > before / 2))
        pairs = tables.store(_open_pairs(banded, turn, last, threshold, misses), f"pairs_{turn}")
        found = tables.store(_similar(pairs, texts, threshold), f"links_{turn}")
        tables.drop(f"pairs_{turn}")
        links = found if links is None else links.union(found)
        degrees = links.union(links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("degree"))
        classes = tables.store(connected_components(links).join(degrees, "node").select(
            F.col("node").alias("text_key"), F.col("component").alias("class"), "degree"), f"classes_{turn}")
        if last:
            break
        before = left
    classes = classes.select("text_key", F.col("class").alias("component"))
    return members.join(classes, "text_key", "left").select(
        "doc_id", "row_key", "text_key", F.coalesce("component", "text_key").alias("class_id"))


def keep_one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with one row left of each near-duplicate class, the one with the smallest id.

    Rows that repeat the survivor's id and text count as copies as well. Null and
    empty texts are one class. Every column passes through, whatever its name.
    """
    key, first_id, first_key = free_name(docs, "_key"), free_name(docs, "_first_id"), free_name(docs, "_first_key")
    classes = near_duplicate_classes(docs, threshold)
    winners = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "row_key")).alias("w")).select(
        F.col("w.doc_id").alias(first_id), F.col("w.row_key").alias(first_key))
    kept = docs.withColumn(key, _row_key()).join(
        winners, F.col(first_id).eqNullSafe(F.col("doc_id")) & (F.col(key) == F.col(first_key)), "left_semi")
    return kept.dropDuplicates(["doc_id", key]).drop(key)
