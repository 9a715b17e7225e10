"""The window profile over a generic activity table (``events``).

``events`` holds (event_id, ts, user_id, event_type, value, props) with
``ts`` as a zone-less timestamp of UTC wall-clock time. The shipped job's
question is asked of it directly: per 12-hour window sliding every 4 hours
and event type, how many ids and distinct ids, and the value statistics --
in batch (every window) and as a watermarked stream (closed windows only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.metrics import window_amount_profile
from tidemark.plans.jobspec import sql_conf
from tidemark.session import run_folder
from tidemark.sources.topic import read_table
from tidemark.streaming.jobs import run_until_caught_up, table_as_stream

PROFILE_COLUMNS = dict(time_col="ts_utc", id_col="user_id", amount_col="value", group_cols=("event_type",))
ACTIVITY_SCHEMA = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
)


def with_utc_time(events: DataFrame) -> DataFrame:
    """Add ``ts_utc``: the zone-less ``ts`` read as UTC wall-clock time.

    The cast is analysed with a UTC session zone, which fixes it into the
    plan whatever zone the session uses later.
    """
    with sql_conf(events.sparkSession, {"spark.sql.session.timeZone": "UTC"}):
        return events.withColumn("ts_utc", F.col("ts").cast("timestamp"))


def activity_window_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids, distinct and duplicate ids and value statistics per 12h/4h window and event type."""
    events = with_utc_time(read_table(spark, base_dir, "events"))
    return window_amount_profile(events, **PROFILE_COLUMNS)


def activity_stream_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same profile as a stream with a 30-minute watermark: closed windows, appended."""
    work = run_folder(spark, "activity_stream_profile")
    table = table_as_stream(base_dir, "events")
    source = spark.readStream.schema(ACTIVITY_SCHEMA).options(**table.options).parquet(table.location)
    events = with_utc_time(source).withWatermark("ts_utc", "30 minutes")
    grouped = events.groupBy(F.window("ts_utc", "12 hours", "4 hours").alias("window"), "event_type").agg(
        F.count("user_id").alias("ids"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count("value").alias("_n"),
    )
    result = grouped.select(
        "window", "event_type", "ids", "min_value", "max_value", "sum_value",
        (F.col("sum_value") / F.when(F.col("_n") > 0, F.col("_n"))).alias("avg_value"),
    )
    writer = (
        result.writeStream.outputMode("append").format("parquet")
        .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
    )
    run_until_caught_up(writer, single_operator=True, spark=spark)
    return spark.read.schema(result.schema).parquet(f"{work}/out")


# --- reference SQL (DuckDB) -------------------------------------------------

_ACTIVITY_WINDOWS = """
WITH e AS (
  SELECT *, CAST(epoch_us(ts) / 1000 AS BIGINT) AS ms FROM events WHERE ts IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ms / 14400000) AS BIGINT) - k) * 14400000 AS ws FROM e, range(3) r(k)
)
"""

ACTIVITY_WINDOW_PROFILE_SQL = _ACTIVITY_WINDOWS + """
SELECT to_timestamp(ws / 1000) AS window_start, to_timestamp((ws + 43200000) / 1000) AS window_end,
       event_type, count(*) AS rows, count(user_id) AS ids, count(DISTINCT user_id) AS distinct_ids,
       count(user_id) - count(DISTINCT user_id) AS duplicate_ids,
       min(value) AS min_amount, max(value) AS max_amount, sum(value) AS sum_amount,
       sum(value) / nullif(count(value), 0) AS avg_amount, count(DISTINCT value) AS distinct_amounts
FROM w GROUP BY ws, event_type
"""

ACTIVITY_STREAM_PROFILE_SQL = _ACTIVITY_WINDOWS + """, cut AS (SELECT max(ms) - 1800000 AS c FROM e)
SELECT {'start': to_timestamp(ws / 1000), 'end': to_timestamp((ws + 43200000) / 1000)} AS window,
       event_type, count(user_id) AS ids, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS sum_value, sum(value) / nullif(count(value), 0) AS avg_value
FROM w, cut WHERE ws + 43200000 <= cut.c GROUP BY ws, event_type
"""
