"""One query per building block, each run over the archived tables.

These expose the single steps of a profiling job -- source, decode, parse,
flatten, time decoding, windows, grouping, metrics, projection, sinks and
output modes -- as queries of ``(spark, base_dir)``, so each step can be
inspected and tested on real data by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import (
    EVENT_SCHEMA_DDL,
    decode_payloads,
    epoch_millis_to_timestamp,
    payload_text,
)
from tidemark.operators import metrics
from tidemark.operators.metrics import amount_stat_parts, finish_amount_stats
from tidemark.operators.windows import event_window, flatten_window, select_fields, window_aggregate
from tidemark.plans.event_reports import SHIPPED_JOB, model_events
from tidemark.plans.jobs import run_batch_job
from tidemark.plans.jobspec import JobSpec
from tidemark.session import run_folder
from tidemark.sources.topic import read_table
from tidemark.streaming.jobs import (
    decode_once,
    read_metrics,
    run_stream_job,
    run_until_caught_up,
    table_as_stream,
)
from tidemark.streaming.reports import window_counts_job


def stream_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic as a stream: every record lands unchanged in a Parquet sink."""
    work = run_folder(spark, "stream_source")
    records = table_as_stream(base_dir).read(spark)
    writer = (
        records.writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    run_until_caught_up(writer, spark=spark)
    return spark.read.schema(records.schema).parquet(f"{work}/records")


def stream_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shipped job's closed windows through Spark's exactly-once Parquet sink."""
    spec = JobSpec(**{**SHIPPED_JOB.__dict__, "output_format": "parquet"})
    run = run_stream_job(spark, spec, table_as_stream(base_dir), run_folder(spark, "stream_sink"),
                         with_crosstab=False)
    return read_metrics(spark, run)


def decode_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload bytes as a ``message`` text column; the envelope is dropped."""
    messages = read_table(spark, base_dir, "messages")
    return messages.select(payload_text(F.col("value")).alias("message"))


def parse_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payload parsed against the declared schema into one ``json`` struct."""
    decoded = decode_payloads(read_table(spark, base_dir, "messages"), EVENT_SCHEMA_DDL)
    return decoded.select(F.struct("id", "timeField", "amount", "country").alias("json"), "bad")


def flatten_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed fields promoted to typed top-level columns."""
    return parse_json(spark, base_dir).select("json.*", "bad")


def decode_epoch_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event times sent as integer epoch milliseconds, beside the timestamp they denote."""
    messages = read_table(spark, base_dir, "messages")
    raw = decode_payloads(messages, "timeField BIGINT", keep=("partition", "offset"), time_fields=())
    return raw.select(
        "partition",
        "offset",
        F.col("timeField").alias("epoch_millis"),
        epoch_millis_to_timestamp(F.col("timeField")).alias("timeField"),
        "bad",
    )


def select_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """A job's select list after aggregation: window bounds, country and two metrics."""
    spec = JobSpec(
        job_name="selected",
        window_duration="1 hour",
        slide_duration=None,
        aggregations=("count(*) AS n", "round(avg(amount), 2) AS avg_amount"),
        select_fields=("window.start", "window.end", "country", "n", "avg_amount"),
        show_active=True,
    )
    return run_batch_job(spark, spec, model_events(spark, base_dir))


def sliding_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timed event once per 12-hour window sliding every 4 hours that holds it."""
    events = model_events(spark, base_dir)
    return events.select(event_window("timeField", "12 hours", "4 hours").alias("window"), *events.columns)


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timed event with its one-day tumbling window."""
    events = model_events(spark, base_dir)
    return events.select(event_window("timeField", "1 day").alias("window"), *events.columns)


def window_group_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group by window, then a dimension field, then a key field."""
    return window_aggregate(
        model_events(spark, base_dir),
        [F.count(F.lit(1)).alias("rows")],
        time_col="timeField",
        duration="12 hours",
        slide="4 hours",
        fields=("country",),
        keys=("id",),
    )


def count_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null ids per 12h/4h window and country."""
    return window_aggregate(
        model_events(spark, base_dir), [metrics.count_ids("id")],
        time_col="timeField", duration="12 hours", slide="4 hours", fields=("country",),
    )


def amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max, average and sum of the amount plus its exact unique values, per window and country."""
    events = model_events(spark, base_dir)
    agg = events.groupBy(event_window("timeField", "12 hours", "4 hours").alias("window"), "country").agg(
        *amount_stat_parts("amount"), F.count_distinct("amount").alias("unique_amounts")
    )
    return agg.select("window", "country", *finish_amount_stats(), "unique_amounts")


def duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids, distinct ids and duplicated ids (ids - distinct ids) per window and country."""
    events = model_events(spark, base_dir)
    agg = events.groupBy(event_window("timeField", "12 hours", "4 hours").alias("window"), "country").agg(
        metrics.count_ids("id", "ids"), metrics.exact_distinct("id", "distinct_ids")
    )
    return flatten_window(agg.withColumn("duplicate_ids", F.col("ids") - F.col("distinct_ids")))


def output_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same window counts streamed in append, update and complete mode, side by side."""
    work = run_folder(spark, "output_modes")
    events = decode_once(spark, window_counts_job("append"), table_as_stream(base_dir), f"{work}/decoded")
    parts = []
    for mode in ("append", "update", "complete"):
        run = run_stream_job(spark, window_counts_job(mode), events, f"{work}/{mode}")
        result = read_metrics(spark, run).select("window", "country", "count", "sum_amount")
        parts.append(result.withColumn("mode", F.lit(mode)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return select_fields(out, ("mode", "window", "country", "count", "sum_amount"))


# --- reference SQL (DuckDB) -------------------------------------------------

DECODE_PAYLOAD_SQL = "SELECT decode(value) AS message FROM messages"

STREAM_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM messages
"""

_EVENT_WINDOWS = """
WITH e AS (
  SELECT *, epoch_ms(timeField) AS ms FROM model_events WHERE timeField IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ms / 14400000) AS BIGINT) - k) * 14400000 AS ws FROM e, range(3) r(k)
)
"""
_WINDOW = "{'start': to_timestamp(ws / 1000), 'end': to_timestamp((ws + 43200000) / 1000)} AS window"

SLIDING_WINDOW_SQL = _EVENT_WINDOWS + f"SELECT {_WINDOW}, id, timeField, amount, country FROM w"

TUMBLING_WINDOW_SQL = """
SELECT {'start': to_timestamp(ws / 1000), 'end': to_timestamp((ws + 86400000) / 1000)} AS window,
       id, timeField, amount, country
FROM (SELECT *, CAST(floor(epoch_ms(timeField) / 86400000) AS BIGINT) * 86400000 AS ws
      FROM model_events WHERE timeField IS NOT NULL)
"""

WINDOW_GROUP_BY_SQL = _EVENT_WINDOWS + f"SELECT {_WINDOW}, country, id, count(*) AS rows FROM w GROUP BY ws, country, id"

COUNT_IDS_SQL = _EVENT_WINDOWS + f"SELECT {_WINDOW}, country, count(id) AS count FROM w GROUP BY ws, country"

AMOUNT_STATS_SQL = _EVENT_WINDOWS + f"""
SELECT {_WINDOW}, country, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(CAST(amount AS DOUBLE)) AS sum_amount,
       sum(CAST(amount AS DOUBLE)) / nullif(count(amount), 0) AS avg_amount,
       count(DISTINCT amount) AS unique_amounts
FROM w GROUP BY ws, country
"""

DUPLICATE_IDS_SQL = _EVENT_WINDOWS + """
SELECT to_timestamp(ws / 1000) AS window_start, to_timestamp((ws + 43200000) / 1000) AS window_end,
       country, count(id) AS ids, count(DISTINCT id) AS distinct_ids,
       count(id) - count(DISTINCT id) AS duplicate_ids
FROM w GROUP BY ws, country
"""

SELECT_METRICS_SQL = """
SELECT to_timestamp(ws / 1000) AS "start", to_timestamp((ws + 3600000) / 1000) AS "end",
       country, count(*) AS n, round(avg(amount), 2) AS avg_amount
FROM (SELECT *, CAST(floor(epoch_ms(timeField) / 3600000) AS BIGINT) * 3600000 AS ws
      FROM model_events WHERE timeField IS NOT NULL)
GROUP BY ws, country
"""
