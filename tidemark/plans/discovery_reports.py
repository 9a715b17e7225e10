"""Reports for finding one's way: payload fields, table columns and unusual volumes.

Every function takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import as_schema, parse_once, payload_text
from tidemark.operators import baselines, discovery
from tidemark.plans.topic_reports import DECODED_MESSAGES_CTE, decoded_messages, messages
from tidemark.session import run_folder
from tidemark.sources.topic import read_table

PROFILED_TABLES = ("model_events", "customer", "orders", "lineitem", "events")


def payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field and JSON type that the topic's payloads carry, inner objects included."""
    texts = messages(spark, base_dir).select(payload_text(F.col("value")).alias("_text"), "timestamp")
    objects = parse_once(texts, as_schema("id STRING"), ["timestamp"]).where("_json IS NOT NULL")
    folder = run_folder(spark, "payload_fields")
    discovery.payload_fields(objects.withColumnRenamed("_text", "text")).write.parquet(folder)
    found = spark.read.parquet(folder)
    rows = found.where(F.size("path") == 0).select("records").first()
    share = F.col("records") / F.lit(rows["records"] if rows else 1)
    return found.where(F.size("path") > 0).select("path", "type", "records", share.alias("share"), "first_seen", "last_seen")


def column_profile(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """Counts, distinct values, ranges and sums of every column of the typed tables."""
    return reduce(DataFrame.union, [discovery.column_profile(read_table(spark, base_dir, t), t) for t in tables])


def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's windows scored against the same time of day in the week before."""
    folder = run_folder(spark, "volume_anomalies")
    events = decoded_messages(spark, base_dir, keep=()).where("NOT bad AND timeField IS NOT NULL")
    baselines.window_counts(events).write.parquet(folder)
    return baselines.volume_anomalies(spark.read.parquet(folder))


# --- reference SQL (DuckDB) -------------------------------------------------

VOLUME_ANOMALIES_SQL = DECODED_MESSAGES_CTE + """, ev AS (
  SELECT country, epoch_ms(timeField) AS ms FROM decoded WHERE NOT bad AND timeField IS NOT NULL
), counts AS (
  SELECT (CAST(floor(ms / 14400000) AS BIGINT) - k) * 14400000 AS ws, country, count(*) AS n FROM ev, range(3) r(k) GROUP BY ALL
), due AS (
  SELECT DISTINCT ws + d * 86400000 AS ws, country FROM counts, range(8) r(d)
  WHERE ws + d * 86400000 + 43200000 <= (SELECT max(ms) FROM ev)
), seven AS (
  SELECT due.ws, due.country, avg(coalesce(c.n, 0)) AS mean, stddev_pop(coalesce(c.n, 0)) AS spread,
         min(coalesce(c.n, 0)) = max(coalesce(c.n, 0)) AS flat
  FROM due CROSS JOIN range(1, 8) r(d)
  LEFT JOIN counts c ON c.ws = due.ws - d * 86400000 AND c.country IS NOT DISTINCT FROM due.country
  GROUP BY ALL
)
SELECT to_timestamp(s.ws / 1000) AS window_start, to_timestamp((s.ws + 43200000) / 1000) AS window_end, s.country,
       coalesce(c.n, 0) AS events, mean AS baseline_mean, spread AS baseline_stddev,
       CASE WHEN NOT flat THEN (coalesce(c.n, 0) - mean) / spread END AS score
FROM seven s LEFT JOIN counts c ON c.ws = s.ws AND c.country IS NOT DISTINCT FROM s.country
"""
