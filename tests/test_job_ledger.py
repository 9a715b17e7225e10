"""Unattended job runs: own topics, triggers, formats and targets, and jobs that break."""

import datetime as dt
import json

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from tidemark.plans.jobspec import JobSpec
from tidemark.session import run_folder
from tidemark.sources.topic import MESSAGE_SCHEMA_DDL
from tidemark.streaming.jobs import folder_as_stream, read_metrics, run_stream_job

JOB_COLUMNS = (
    "job_name STRING, object_schema STRING, watermark_field STRING, watermark_duration STRING, window_field STRING, "
    "window_duration STRING, slide_duration STRING, group_by_key_fields ARRAY<STRING>, group_by_fields ARRAY<STRING>, "
    "aggregations ARRAY<STRING>, output_mode STRING, output_format STRING, output_start STRING, output_start_stats STRING, "
    "trigger_time STRING, check_point_location STRING, kafka_topic STRING, show_active BOOLEAN, cross_tab_1 STRING, "
    "cross_tab_2 STRING, select_fields ARRAY<STRING>"
)


def job(name, **changes):
    row = dict(
        job_name=name, object_schema="id STRING, timeField BIGINT, amount FLOAT, country STRING", watermark_field="timeField",
        watermark_duration="30 minutes", window_field="timeField", window_duration="1 hour", slide_duration="1 hour",
        group_by_key_fields=[], group_by_fields=["country"], aggregations=["count(id) AS count"], output_mode="append",
        output_format="es", output_start=f"jobs/{name}", output_start_stats=None, trigger_time="0",
        check_point_location=f"/chk/{name}", kafka_topic="a", show_active=False, cross_tab_1=None, cross_tab_2=None, select_fields=["*"])
    return tuple((row | changes).values())


def messages(spark, topic, hours, first=0):
    """Made-up events, one per hour given."""
    start = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = []
    for n, (hour, country) in enumerate(hours):
        at = int(start.timestamp() * 1000) + int(hour * 3_600_000)
        value = json.dumps({"id": str(n), "timeField": at, "amount": 1.5, "country": country}).encode()
        rows.append((None, value, topic, 0, first + n, start, 1))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA_DDL)


def test_updates_without_window_keep_every_row(spark):
    work = run_folder(spark, "update")
    spec = JobSpec("u", window_duration="1 hour", slide_duration="1 hour", aggregations=("count(id) AS count",),
                   output_mode="update", output_format="json", select_fields=("country", "count"))
    for first, hours in ((0, [(1, "X"), (2, "X")]), (10, [(2.5, "X"), (3, "X")])):
        messages(spark, "a", hours, first).write.parquet(f"{work}/topic/{first}")
        run = run_stream_job(spark, spec, folder_as_stream(f"{work}/topic"), work)
    assert sorted(map(tuple, read_metrics(spark, run).collect())) == [("X", 1), ("X", 1), ("X", 2)]


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.options = dict(options)

    def write(self, rows):
        with open(self.options["caught"], "a") as out:
            for row in rows:
                out.write(json.dumps([self.options["es.resource"], self.options["es.mapping.id"], row.doc_id, row.country, row["count"]]) + "\n")
        return WriterCommitMessage()


class StandInIndex(DataSource):
    """Takes the index connector's name and notes what it is given."""

    @classmethod
    def name(cls):
        return "stand_in_index"

    def writer(self, schema, overwrite):
        return _Writer(self.options)


def test_index_gets_documents_by_id(spark, monkeypatch, tmp_path):
    from tidemark.streaming import sinks

    spark.dataSource.register(StandInIndex)
    monkeypatch.setattr(sinks, "INDEX_FORMAT", "stand_in_index")
    batch = spark.createDataFrame([("k1", None, 2), ("k2", "X", 1)], "doc_id STRING, country STRING, count BIGINT")
    sink = sinks.DocumentSink(run_folder(spark, "index"), "j", resource="model/metrics", options={"caught": str(tmp_path / "caught")})
    sink.write_batch(batch, 0)
    lines = sorted(json.loads(x) for x in (tmp_path / "caught").read_text().splitlines())
    assert lines == [["model/metrics", "doc_id", "k1", None, 2], ["model/metrics", "doc_id", "k2", "X", 1]]
    assert sinks.index_options("model/metrics")["es.spark.dataframe.write.null"] == "true"
