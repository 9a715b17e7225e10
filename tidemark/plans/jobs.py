"""End-to-end profiling jobs built from a ``JobSpec``.

``run_batch_job`` is the bounded form: decode (when given topic records),
window, group, aggregate and select -- every window is returned and the
watermark has no effect. The streaming form lives in ``tidemark.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import decode_payloads
from tidemark.operators.windows import fine_group_tasks, fine_window_aggregate, select_fields, window_aggregate
from tidemark.plans.jobspec import JobSpec, job_sql
from tidemark.streaming.sinks import ROW_DAY, ROW_KEY, document_id


def decode_for_job(spec: JobSpec, messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records with the job's schema; bad records are set aside."""
    decoded = decode_payloads(messages, spec.schema, time_fields=spec.time_fields, keep=keep)
    return decoded.where(~decoded["bad"]).drop("bad")


def aggregate(spark: SparkSession, spec: JobSpec, events: DataFrame, rows: int | None = None) -> DataFrame:
    """Group by window, dimension fields and key fields; aggregate.

    ``rows``, the size of a bounded input, sets the number of tasks for jobs with key fields.
    """
    grouping = {
        "time_col": spec.window_field,
        "duration": spec.window_duration,
        "slide": spec.slide_duration,
        "fields": spec.group_by_fields,
        "keys": spec.group_by_key_fields,
    }
    with job_sql(spark):
        if rows is None or not spec.group_by_key_fields:
            return window_aggregate(events, spec.aggregate_columns(), **grouping)
        tasks = fine_group_tasks(spark, rows, spec.window_duration, spec.slide_duration)
        return fine_window_aggregate(events, spec.aggregate_columns(), tasks=tasks, **grouping)


def profile(spark: SparkSession, spec: JobSpec, events: DataFrame, rows: int | None = None) -> DataFrame:
    """The job's window profile with its selected columns."""
    return select_fields(aggregate(spark, spec, events, rows), spec.select_fields)


def keyed_profile(spark: SparkSession, spec: JobSpec, events: DataFrame, dated: bool = False, rows: int | None = None) -> DataFrame:
    """The profile with ``ROW_KEY`` first: a digest of window and grouping values, selected or not.

    ``dated`` adds ``ROW_DAY``, the number of the UTC day on which the window starts.
    """
    found = aggregate(spark, spec, events, rows)
    grouping = [F.col(c) for c in (*spec.group_by_fields, *spec.group_by_key_fields)]
    key = document_id(F.lit(spec.job_name), F.col("window"), grouping).alias(ROW_KEY)
    chosen = [c for c in (spec.select_fields or ("*",))]
    day = [F.floor(F.unix_seconds("window.start") / 86_400).cast("int").alias(ROW_DAY)] if dated else []
    return found.select(key, *day, *[F.col(c) for c in chosen])


def run_batch_job(spark: SparkSession, spec: JobSpec, events: DataFrame) -> DataFrame:
    """The job on a bounded table of typed events: every window returned."""
    return profile(spark, spec, events)


def run_batch_job_on_messages(spark: SparkSession, spec: JobSpec, messages: DataFrame) -> DataFrame:
    """The job on archived topic records: decode with the job schema, then profile."""
    return profile(spark, spec, decode_for_job(spec, messages), messages.count() if spec.group_by_key_fields else None)
