"""Audits of the topic itself: redeliveries, producer replays, offset gaps, lag.

A record is identified by (topic, partition, offset). Rows sharing that
identity are the same record read twice; an *event* resent by a producer is a
new record (new offset) carrying the same event fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date

RECORD_KEY = ("topic", "partition", "offset")
EVENT_FIELDS = ("id", "timeField", "amount", "country")

# Offsets are cut into blocks of this many positions for the gap scan, so no
# single task ever has to order a whole topic partition.
OFFSET_BLOCK = 1 << 20


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Records that occur in two or more rows, with their copy count and arrival."""
    return (
        messages.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("arrival"))
        .where(F.col("copies") >= 2)
    )


def replayed_events(decoded: DataFrame) -> DataFrame:
    """Events carried by two or more distinct records, with first and last arrival.

    Read-twice copies collapse first (one row per record identity), then
    records are grouped by the event tuple; null amounts or countries match.
    """
    records = (
        decoded.where(~F.col("bad") & F.col("id").isNotNull() & F.col("timeField").isNotNull())
        .groupBy(*RECORD_KEY, *EVENT_FIELDS)
        .agg(F.min("timestamp").alias("timestamp"))
    )
    return (
        records.groupBy(*EVENT_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("records") >= 2)
    )


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offsets between neighbouring present offsets of each partition.

    Offsets are hash-partitioned by (topic, partition, offset block): copies
    collapse and neighbours are found inside each block with ``lead``; the
    neighbour across a block boundary comes from a second, tiny pass over
    the per-block minimum and maximum.
    """
    blocked = messages.select(
        "topic", "partition", "offset", F.floor(F.col("offset") / F.lit(block)).alias("_block")
    ).repartition("topic", "partition", "_block")
    offsets = blocked.distinct()
    inside = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    within = offsets.select(
        "topic",
        "partition",
        F.col("offset").alias("after_offset"),
        F.lead("offset").over(inside).alias("next_offset"),
    )
    bounds = offsets.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    across_w = Window.partitionBy("topic", "partition").orderBy("_block")
    across = bounds.select(
        "topic",
        "partition",
        F.col("_hi").alias("after_offset"),
        F.lead("_lo").over(across_w).alias("next_offset"),
    )
    pairs = within.unionByName(across)
    return pairs.where(F.col("next_offset") - F.col("after_offset") > 1).select(
        "topic",
        "partition",
        "after_offset",
        "next_offset",
        (F.col("next_offset") - F.col("after_offset") - 1).alias("missing"),
    )


def event_lag_profile(decoded: DataFrame, late_seconds: int = 1800) -> DataFrame:
    """Arrival minus event time per partition and UTC arrival day, with percentiles."""
    events = decoded.where(~F.col("bad") & F.col("timeField").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("timeField")) / F.lit(1_000_000.0)
    staged = events.select("partition", utc_date(F.col("timestamp")).alias("day"), lag.alias("lag"))
    agg = staged.groupBy("partition", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("lag") > late_seconds, 1).otherwise(0)).cast("bigint").alias("late_records"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("bigint").alias("ahead_records"),
        F.max("lag").alias("max_lag_seconds"),
        F.percentile_approx("lag", [0.5, 0.99], 10000).alias("_q"),
    )
    return agg.select(
        "partition",
        "day",
        "records",
        "late_records",
        "ahead_records",
        "max_lag_seconds",
        F.col("_q")[0].alias("p50_lag_seconds"),
        F.col("_q")[1].alias("p99_lag_seconds"),
    )


def partition_skew_report(decoded: DataFrame) -> DataFrame:
    """Per topic partition: share of all records, distinct keys and the hottest key.

    Records are counted per (partition, key) first -- map-side combined, so a
    hot key costs one row per task -- and the hottest key per partition is a
    ``max`` over (records, key) structs, another partial aggregate. Ties go to
    the larger key text.
    """
    keyed = decoded.select(
        "topic", "partition", F.col("key").cast("string").alias("_key"),
        (~F.col("bad")).cast("int").alias("_event"),
    )
    per_key = keyed.groupBy("topic", "partition", "_key").agg(
        F.count(F.lit(1)).alias("_records"), F.sum("_event").cast("bigint").alias("_events")
    )
    per_partition = per_key.groupBy("topic", "partition").agg(
        F.sum("_records").cast("bigint").alias("records"),
        F.sum("_events").cast("bigint").alias("events"),
        F.count("_key").alias("keys"),
        F.max(F.when(F.col("_key").isNotNull(), F.struct("_records", "_key"))).alias("_top"),
    )
    total = F.sum("records").over(Window.partitionBy())
    return per_partition.select(
        "topic",
        "partition",
        "records",
        "events",
        (F.col("records") / total).alias("record_share"),
        "keys",
        F.col("_top._key").alias("top_key"),
        F.col("_top._records").alias("top_key_records"),
        (F.col("_top._records") / F.col("records")).alias("top_key_share"),
    )
