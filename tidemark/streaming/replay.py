"""Replay archived topic records day by day, as they once arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date
from tidemark.plans.jobspec import JobSpec
from tidemark.streaming.jobs import StreamSource, read_metrics, run_stream_job

ARRIVAL_DAY = "arrival_day"


def write_arrival_days(messages: DataFrame, folder: str) -> list[str]:
    """Write the records in one folder per UTC arrival day, of any number of files; a file pattern for each day, in order.

    Records without an arrival time come last.
    """
    day = F.coalesce(F.date_format(utc_date(F.col("timestamp")), "yyyy-MM-dd"), F.lit("unknown"))
    dated = messages.withColumn(ARRIVAL_DAY, day)
    dated.hint("rebalance", ARRIVAL_DAY).write.partitionBy(ARRIVAL_DAY).parquet(folder)
    written = messages.sparkSession.read.schema(dated.schema).parquet(folder)
    return [f"{folder}/{ARRIVAL_DAY}={r[0]}/*.parquet" for r in written.select(ARRIVAL_DAY).distinct().orderBy(ARRIVAL_DAY).collect()]


def replay_days(spark: SparkSession, spec: JobSpec, messages: DataFrame, work_dir: str, state_partitions: int | None = None) -> DataFrame:
    """The job's metrics after a stream run for each arrival day, oldest first.

    All runs share one checkpoint, so watermark and open windows carry over from
    day to day. A day is one micro-batch however many files it has, and the
    order of days doesn't depend on the files' times. Each run costs a few seconds
    to start, so this is for days that hold much more than that.
    """
    work = work_dir.rstrip("/")
    run = None
    # Without records there is still one run, over an empty folder.
    for files in write_arrival_days(messages, f"{work}/days") or [f"{work}/days"]:
        # A pattern may change between runs of one checkpoint; a plain folder may not.
        run = run_stream_job(spark, spec, StreamSource(files), f"{work}/job", state_partitions=state_partitions, with_crosstab=False)
    return read_metrics(spark, run)
