"""Reports over the typed event table (``model_events``).

Every function takes ``(spark, base_dir)``, reads ``<base_dir>/model_events.parquet``
and returns a DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over the same tables (views named after the tables); the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date
from tidemark.operators import metrics, quality
from tidemark.operators.pivots import pivot_counts
from tidemark.operators.windows import event_window, window_aggregate
from tidemark.plans.jobspec import JobSpec, job_sql
from tidemark.sources.topic import read_table

# Countries spread into columns by the window pivot, matched exactly.
PIVOT_COUNTRIES = ("SPAIN", "FRANCE", "GERMANY", "ITALY", "PORTUGAL")

# The shipped profile with its defects fixed: counts ids and estimates
# distinct ids and amounts per 12-hour window sliding every 4 hours.
SHIPPED_JOB = JobSpec(
    job_name="job1_fixed",
    aggregations=(
        "count(Id) as count",
        "approx_count_distinct(Id) as countUniqueId",
        "approx_count_distinct(amount) as countUniqueQty",
    ),
    cross_tab_1="country",
    cross_tab_2="id",
)

# User aggregate expressions evaluated per window and country.
EXPRESSION_LIST = (
    "count(*) AS n",
    "count(*) - count(id) AS missing_ids",
    "max(amount) - min(amount) AS amount_range",
    "round(avg(amount), 2) AS avg_amount",
    "sum(amount) / count(DISTINCT id) AS amount_per_id",
)


def model_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed event table."""
    return read_table(spark, base_dir, "model_events")


def window_amount_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, ids, distinct/duplicate ids and amount statistics per 12h/4h window and country."""
    return metrics.window_amount_profile(model_events(spark, base_dir))


def batch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shipped job on the bounded table: every window, no watermark cut."""
    from tidemark.plans.jobs import run_batch_job

    return run_batch_job(spark, SHIPPED_JOB, model_events(spark, base_dir))


def aggregate_expressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user list of SQL aggregate expressions per 12h/4h window and country."""
    spec = JobSpec(job_name="expressions", aggregations=EXPRESSION_LIST, show_active=True)
    with job_sql(spark):
        return window_aggregate(
            model_events(spark, base_dir),
            spec.aggregate_columns(),
            time_col="timeField",
            duration="12 hours",
            slide="4 hours",
            fields=("country",),
        )


def approx_distinct_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog distinct-id estimate beside the exact count, with the error check."""
    return metrics.distinct_with_estimate(model_events(spark, base_dir))


def duplicate_id_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids seen two or more times per window and country."""
    return metrics.duplicate_id_detail(model_events(spark, base_dir))


def window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input rows, timed rows, windows, result rows and memberships of a profile run."""
    return metrics.window_totals(model_events(spark, base_dir))


def window_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of chosen countries as columns of each 12h/4h window's row."""
    events = model_events(spark, base_dir)
    window = event_window("timeField", "12 hours", "4 hours").alias("window")
    return pivot_counts(events, [window], "country", PIVOT_COUNTRIES)


def dense_sliding_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 24-hour totals per country, refreshed every hour (24 windows per event)."""
    return metrics.pane_profile(
        model_events(spark, base_dir),
        time_col="timeField",
        group_cols=("country",),
        duration_hours=24,
        slide_hours=1,
    )


def amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of the amount per UTC day and country."""
    events = model_events(spark, base_dir).where(
        F.col("timeField").isNotNull() & F.col("amount").isNotNull()
    )
    q = F.percentile_approx("amount", [0.5, 0.95], 10000)
    out = events.groupBy(utc_date(F.col("timeField")).alias("day"), "country").agg(
        F.count("amount").alias("amounts"), q.alias("_q")
    )
    return out.select(
        "day",
        "country",
        "amounts",
        F.col("_q")[0].alias("p50_amount"),
        F.col("_q")[1].alias("p95_amount"),
    )


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily completeness: rows and missing values per column, untimed rows apart."""
    return quality.null_profile(model_events(spark, base_dir))


# --- reference SQL (DuckDB) -------------------------------------------------

# Each timed event copied into its three 12-hour windows sliding every 4 hours.
_WINDOWED_EVENTS = """
WITH e AS (
  SELECT *, epoch_ms(timeField) AS ms FROM model_events WHERE timeField IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ms / 14400000) AS BIGINT) - k) * 14400000 AS ws
  FROM e, range(3) r(k)
)
"""

WINDOW_AMOUNT_PROFILE_SQL = _WINDOWED_EVENTS + """
SELECT to_timestamp(ws / 1000) AS window_start,
       to_timestamp((ws + 43200000) / 1000) AS window_end,
       country,
       count(*) AS rows, count(id) AS ids, count(DISTINCT id) AS distinct_ids,
       count(id) - count(DISTINCT id) AS duplicate_ids,
       min(amount) AS min_amount, max(amount) AS max_amount,
       sum(CAST(amount AS DOUBLE)) AS sum_amount,
       sum(CAST(amount AS DOUBLE)) / nullif(count(amount), 0) AS avg_amount,
       count(DISTINCT amount) AS distinct_amounts
FROM w GROUP BY ws, country
"""

AGGREGATE_EXPRESSIONS_SQL = _WINDOWED_EVENTS + """
SELECT {'start': to_timestamp(ws / 1000), 'end': to_timestamp((ws + 43200000) / 1000)} AS window,
       country,
       count(*) AS n,
       count(*) - count(id) AS missing_ids,
       max(amount) - min(amount) AS amount_range,
       round(avg(amount), 2) AS avg_amount,
       sum(CAST(amount AS DOUBLE)) / nullif(count(DISTINCT id), 0) AS amount_per_id
FROM w GROUP BY ws, country
"""

DUPLICATE_ID_DETAIL_SQL = _WINDOWED_EVENTS + """
SELECT to_timestamp(ws / 1000) AS window_start,
       to_timestamp((ws + 43200000) / 1000) AS window_end,
       country, id, count(*) AS occurrences
FROM w WHERE id IS NOT NULL
GROUP BY ws, country, id HAVING count(*) >= 2
"""

WINDOW_TOTALS_SQL = _WINDOWED_EVENTS + """, g AS (SELECT ws, country, count(*) AS n FROM w GROUP BY ws, country)
SELECT (SELECT count(*) FROM model_events) AS input_rows,
       (SELECT count(timeField) FROM model_events) AS timed_rows,
       (SELECT count(DISTINCT ws) FROM g) AS windows,
       (SELECT count(*) FROM g) AS result_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM g) AS memberships
"""

WINDOW_PIVOT_SQL = _WINDOWED_EVENTS + """
SELECT {'start': to_timestamp(ws / 1000), 'end': to_timestamp((ws + 43200000) / 1000)} AS window,
       count(*) FILTER (WHERE country = 'SPAIN') AS SPAIN,
       count(*) FILTER (WHERE country = 'FRANCE') AS FRANCE,
       count(*) FILTER (WHERE country = 'GERMANY') AS GERMANY,
       count(*) FILTER (WHERE country = 'ITALY') AS ITALY,
       count(*) FILTER (WHERE country = 'PORTUGAL') AS PORTUGAL,
       count(*) FILTER (WHERE country IS NULL
                        OR country NOT IN ('SPAIN', 'FRANCE', 'GERMANY', 'ITALY', 'PORTUGAL')) AS other
FROM w GROUP BY ws
"""

DENSE_SLIDING_PROFILE_SQL = """
WITH e AS (
  SELECT *, epoch_ms(timeField) AS ms FROM model_events WHERE timeField IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ms / 3600000) AS BIGINT) - k) * 3600000 AS ws
  FROM e, range(24) r(k)
)
SELECT to_timestamp(ws / 1000) AS window_start,
       to_timestamp((ws + 86400000) / 1000) AS window_end,
       country, count(*) AS rows, sum(CAST(amount AS DOUBLE)) AS sum_amount,
       count(DISTINCT id) AS distinct_ids
FROM w GROUP BY ws, country
"""

NULL_PROFILE_SQL = """
SELECT CAST(timezone('UTC', timeField) AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE country IS NOT NULL AND trim(country, ' \t\n\r') = '') AS blank_country
FROM model_events GROUP BY 1
"""
