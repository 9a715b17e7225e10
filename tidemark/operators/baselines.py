"""Window counts against the same time of day on the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import event_window

DAY_MICROS = 86_400_000_000
BASELINE_DAYS = 7


def window_counts(events: DataFrame, duration: str = "12 hours", slide: str = "4 hours") -> DataFrame:
    """Events per window and country, with the latest event time among them."""
    return events.groupBy(event_window("timeField", duration, slide).alias("window"), "country").agg(
        F.count("*").alias("n"), F.max("timeField").alias("latest"))


def volume_anomalies(counts: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Score windows against those that start 1 to ``days`` days earlier, silent ones counting 0.

    Each count is handed to its own window and to those it is a baseline for, so
    silent windows appear where they matter and no grid of countries and times is
    built. Windows that end after the latest event are still filling and left out.
    The spread is computed from whole numbers, so equal counts give exactly 0.
    """
    latest = counts.agg(F.max("latest")).first()[0]
    start, length = F.unix_micros("window.start"), F.unix_micros("window.end") - F.unix_micros("window.start")
    handed = counts.select("country", "n", length.alias("length"), start.alias("start"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later"))
    n = F.col("n").cast("decimal(19,0)")
    past = F.col("later") > 0
    scored = handed.groupBy((F.col("start") + F.col("later") * DAY_MICROS).alias("start"), "length", "country").agg(
        F.coalesce(F.sum(F.when(~past, F.col("n"))), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.when(past, n)), F.lit(0)).alias("total"), F.coalesce(F.sum(F.when(past, n * n)), F.lit(0)).alias("squares"))
    mean = F.col("total").cast("double") / days
    spread = F.sqrt((F.col("squares") * days - F.col("total") * F.col("total")).cast("double")) / days
    rows = scored.select(
        F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + F.col("length")).alias("window_end"),
        "country", "events", mean.alias("baseline_mean"), spread.alias("baseline_stddev"))
    score = (F.col("events") - F.col("baseline_mean")) / F.nullif("baseline_stddev", F.lit(0.0))
    return rows.where(F.col("window_end") <= F.lit(latest)).withColumn("score", score)
