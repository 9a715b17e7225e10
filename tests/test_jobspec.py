"""Job descriptions: validation codes on hand-built rows, trigger parsing, runs."""

from pyspark.sql import types as T

from tidemark.plans.jobspec import JobSpec, validate_job_specs

JOB_TABLE = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("object_schema", T.StringType()),
    T.StructField("watermark_field", T.StringType()),
    T.StructField("watermark_duration", T.StringType()),
    T.StructField("window_field", T.StringType()),
    T.StructField("window_duration", T.StringType()),
    T.StructField("slide_duration", T.StringType()),
    T.StructField("group_by_key_fields", T.ArrayType(T.StringType())),
    T.StructField("group_by_fields", T.ArrayType(T.StringType())),
    T.StructField("aggregations", T.ArrayType(T.StringType())),
    T.StructField("output_mode", T.StringType()),
    T.StructField("trigger_time", T.StringType()),
    T.StructField("check_point_location", T.StringType()),
    T.StructField("show_active", T.BooleanType()),
    T.StructField("cross_tab_1", T.StringType()),
    T.StructField("cross_tab_2", T.StringType()),
    T.StructField("select_fields", T.ArrayType(T.StringType())),
])
SCHEMA = "id STRING, timeField BIGINT, amount FLOAT, country STRING"


# Job rows below are made up for the test; each breaks one rule.
def job(name, **over):
    row = dict(
        job_name=name, object_schema=SCHEMA, watermark_field="timeField", watermark_duration="30 minutes",
        window_field="timeField", window_duration="12 hours", slide_duration="4 hours",
        group_by_key_fields=[], group_by_fields=["country"], aggregations=["count(Id) as count"],
        output_mode="append", trigger_time="0", check_point_location=f"/chk/{name}", show_active=False,
        cross_tab_1=None, cross_tab_2=None, select_fields=["*"],
    )
    row.update(over)
    return tuple(row[f.name] for f in JOB_TABLE.fields)


def problems(spark, rows):
    df = spark.createDataFrame(rows, JOB_TABLE)
    return {r.job_name: (r.valid, list(r.problems)) for r in validate_job_specs(df).collect()}


def test_each_problem_code(spark):
    got = problems(spark, [
        job("ok", aggregations=["round(avg(amount), 2) AS avg_amount", "max(amount) - min(amount) AS r"],
            select_fields=["window.start", "country", "avg_amount"]),
        job("missing", aggregations=["sum(quantity) AS q"]),
        job("key_missing", group_by_key_fields=["account"]),
        job("slide", window_duration="1 hour", slide_duration="2 hours"),
        job("months", slide_duration="1 month", window_duration="1 month"),
        job("years_watermark", watermark_duration="1 year"),
        job("empty", aggregations=[]),
        job("split", window_field="eventTime"),
        job("split_update", window_field="timeField2", output_mode="update"),
        job("mode", output_mode="upsert"),
        job("distinct", aggregations=["count(DISTINCT id) AS d"]),
        job("distinct_batch", aggregations=["count(DISTINCT id) AS d"], show_active=True),
        job("select", select_fields=["window, country"]),
        job("half_crosstab", cross_tab_1="country"),
        job("shared_a", check_point_location="/chk/same"),
        job("shared_b", check_point_location="/chk/same"),
        job("trigger", trigger_time="soon"),
        job("trigger_text", trigger_time="10 seconds"),
    ])
    assert got["ok"] == (True, [])
    assert got["missing"] == (False, ["missing_field"])
    assert got["key_missing"] == (False, ["missing_field"])
    assert got["slide"] == (False, ["slide_exceeds_window"])
    assert got["months"] == (False, ["month_interval"])
    assert got["years_watermark"] == (False, ["month_interval"])
    assert got["empty"] == (False, ["no_aggregations"])
    assert got["split"] == (False, ["missing_field", "window_not_watermark"])
    assert got["split_update"] == (False, ["missing_field"])
    assert got["mode"] == (False, ["bad_output_mode"])
    assert got["distinct"] == (False, ["distinct_in_stream"])
    assert got["distinct_batch"] == (True, [])
    assert got["select"] == (False, ["bad_select"])
    assert got["half_crosstab"] == (False, ["crosstab_incomplete"])
    assert got["shared_a"] == got["shared_b"] == (False, ["shared_checkpoint"])
    assert got["trigger"] == (False, ["bad_trigger"])
    assert got["trigger_text"] == (True, [])


def test_trigger_and_time_fields():
    assert JobSpec("a", trigger_time="60000").trigger == {"processingTime": "60000 milliseconds"}
    assert JobSpec("a", trigger_time="10 seconds").trigger == {"processingTime": "10 seconds"}
    spec = JobSpec("a", watermark_field="TIMEFIELD", window_field="timeField")
    assert spec.time_fields == ("timeField",)


def test_division_by_zero_count_is_null(spark):
    """Job aggregates follow non-ANSI rules: x / count(DISTINCT id) with no ids is null."""
    import datetime as dt

    from tidemark.plans.jobs import run_batch_job

    events = spark.createDataFrame(
        [(None, dt.datetime(2024, 1, 2, 1), 5.0, "X")], "id STRING, timeField TIMESTAMP, amount FLOAT, country STRING"
    )
    spec = JobSpec("z", aggregations=("sum(amount) / count(DISTINCT id) AS per_id",), show_active=True)
    rows = run_batch_job(spark, spec, events).collect()
    assert len(rows) == 3 and all(r.per_id is None for r in rows)


def test_document_sink_replay_overwrites(spark):
    import datetime as dt

    from tidemark.session import run_folder
    from tidemark.streaming.sinks import DocumentSink

    sink = DocumentSink(run_folder(spark, "docs"), "j")
    columns = "doc_id STRING, window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, country STRING, count BIGINT"
    half_day = (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 12))
    batch = spark.createDataFrame([("a", half_day, None, 3)], columns)
    sink.write_batch(batch, 0)
    sink.write_batch(batch, 0)
    docs = sink.read(spark, batch.drop("doc_id").schema).collect()
    assert len(docs) == 1 and docs[0].country is None and docs[0]["count"] == 3 and docs[0].window.start == half_day[0]
    # A later batch replaces the document of the same id.
    sink.write_batch(spark.createDataFrame([("a", half_day, None, 4), ("b", half_day, "X", 1)], columns), 1)
    assert sorted((r.doc_id, r["count"]) for r in sink.read(spark, batch.drop("doc_id").schema).collect()) == [("a", 4), ("b", 1)]
    raw = spark.read.text(f"{sink.root}/batch_id=0").first().value
    assert '"country":null' in raw


def test_type_names_as_columns_and_nested_schemas(spark):
    schema = "id STRING, timeField TIMESTAMP, amount DECIMAL(10,2), place STRUCT<city: STRING, at: ARRAY<INT>>, country STRING"
    got = problems(spark, [
        job("date_missing", aggregations=["max(date) AS d"]),
        job("timestamp_missing", aggregations=["count(timestamp) AS n"]),
        job("cast", aggregations=["sum(CAST(amount AS DECIMAL(10, 2))) AS s", "max(cast(amount as double)) AS m"]),
        job("nested", object_schema=schema),
        job("inner_field", object_schema=schema, aggregations=["max(city) AS c"]),
    ])
    assert got["date_missing"] == got["timestamp_missing"] == got["inner_field"] == (False, ["missing_field"])
    assert got["cast"] == got["nested"] == (True, [])
