"""Reports on changes in what producers send.

Every function takes ``(spark, base_dir)`` and reads ``<base_dir>/messages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.decode import EVENT_SCHEMA_DDL, decode_payloads
from tidemark.operators import drift
from tidemark.plans.topic_reports import DECODED_MESSAGES_CTE, messages
from tidemark.session import run_folder


def value_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each day's amounts and countries lie from those of the week before.

    This notices producers that change units, signs or spellings while the number
    of events looks normal. The topic is decoded once, into counts per value.
    """
    folder = run_folder(spark, "value_drift")
    drift.daily_value_counts(decode_payloads(messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=("timestamp",))).write.parquet(folder)
    return drift.value_drift(spark.read.parquet(folder))


# --- reference SQL (DuckDB) -------------------------------------------------

VALUE_DRIFT_SQL = DECODED_MESSAGES_CTE + """, ev AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(amount AS DOUBLE) AS amount, country FROM decoded WHERE NOT bad
), pool AS (
  SELECT d.day, ev.day = d.day AS today, amount, country
  FROM (SELECT DISTINCT day FROM ev) d JOIN ev ON ev.day BETWEEN d.day - 7 AND d.day
), totals AS (
  SELECT day, count(*) FILTER (today) AS c, count(*) FILTER (NOT today) AS cb,
         count(amount) FILTER (today) AS a, count(amount) FILTER (NOT today) AS ab
  FROM pool GROUP BY day
), reached AS (
  SELECT day, sum(count(*) FILTER (today)) OVER w AS n, sum(count(*) FILTER (NOT today)) OVER w AS nb
  FROM pool WHERE amount IS NOT NULL GROUP BY day, amount WINDOW w AS (PARTITION BY day ORDER BY amount)
), countries AS (
  SELECT day, count(*) FILTER (today) AS n, count(*) FILTER (NOT today) AS nb FROM pool GROUP BY day, country
)
SELECT day, 'amount' AS field, a AS day_values, ab AS baseline_values, max(abs(n / a - nb / ab)) AS distance
FROM reached JOIN totals USING (day) WHERE a > 0 AND ab > 0 GROUP BY ALL
UNION ALL
SELECT day, 'country', c, cb, sum(abs(n / c - nb / cb)) / 2
FROM countries JOIN totals USING (day) WHERE c > 0 AND cb > 0 GROUP BY ALL
"""
