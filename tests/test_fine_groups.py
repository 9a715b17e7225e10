"""Grouping by fine keys: more records make more tasks, not larger ones."""

import datetime as dt
import os

from pyspark.sql import functions as F
from tidemark.operators import windows
from tidemark.plans.jobs import run_batch_job_on_messages
from tidemark.plans.jobspec import JobSpec
from tidemark.sources.topic import MESSAGE_SCHEMA_DDL

HOUR = 3_600_000


def made_up_messages(spark, rows):
    """One event an hour, each of an account of its own but every tenth, which all belong to one."""
    payloads = [f'{{"id":"{0 if n % 10 == 0 else n}","timeField":{1704067200000 + n * HOUR},"amount":{n % 7}}}'.encode() for n in range(rows)]
    data = [(None, p, "models", 0, n, dt.datetime(2024, 1, 2), 0) for n, p in enumerate(payloads)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA_DDL).coalesce(1)


def test_account_groups_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(windows, "WINDOWED_ROWS_PER_TASK", 50)
    spec = JobSpec("accounts", window_duration="1 day", slide_duration="6 hours", group_by_fields=(), group_by_key_fields=("id",),
                   aggregations=("count(id) AS count", "max(amount) - min(amount) AS amount_range"))
    found = run_batch_job_on_messages(spark, spec, made_up_messages(spark, 1000))
    assert found.columns == ["window", "id", "count", "amount_range"]
    assert found.agg(F.sum("count")).first()[0] == 4000
    assert found.count() == found.select("window", "id").distinct().count()
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) < 150
