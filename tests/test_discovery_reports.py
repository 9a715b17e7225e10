"""Payload fields, column profiles and volume anomalies on made-up rows and the sample tables."""

import datetime as dt
import json

from tests.oracle import compare_with_sql
from tidemark.operators import baselines, discovery
from tidemark.plans import discovery_reports


def test_fields_of_any_depth_and_number_spelling(spark):
    deep = json.dumps({"k": 1})
    for _ in range(60):
        deep = '{"k":' + deep + "}"
    texts = ['{"a":1,"b":{"a":2.0,"A b":[{"x":1}],"e":{}}}', '{"a":1e2,"b":null," a":true}', deep, "{}", '{"a":-0,"a2":12345678901234567890123,"é":"\\ud800"}']
    rows = [(t, dt.datetime(2024, 1, 1, n)) for n, t in enumerate(texts)]
    found = discovery.payload_fields(spark.createDataFrame(rows, "text string, timestamp timestamp")).collect()
    got = {(tuple(r.path), r.type): r.records for r in found}
    depth = {(("k",) * n, "object"): 1 for n in range(1, 61)} | {(("k",) * 61, "integer"): 1}
    assert got == depth | {
        ((), "object"): 5, (("a",), "integer"): 2, (("a",), "decimal"): 1, (("b",), "object"): 1, (("b",), "null"): 1, (("b", "a"), "decimal"): 1,
        (("b", "A b"), "array"): 1, (("b", "e"), "object"): 1, ((" a",), "boolean"): 1, (("a2",), "integer"): 1, (("é",), "string"): 1}
    a = next(r for r in found if r.path == ["a"] and r.type == "integer")
    assert (a.first_seen.hour, a.last_seen.hour) == (0, 4)


def test_payload_fields_cover_all_good_records(spark, sf0001):
    found = discovery_reports.payload_fields(spark, sf0001)
    assert found.where("share > 1 OR share <= 0").count() == 0
    assert found.where("path = array('meta', 'src')").count() >= 1


def test_column_profile(spark):
    rows = [(1.5, "", 3, b"x", True), (float("nan"), "A", 3, None, None), (-0.0, "a", None, b"x", None), (0.0, "a", 2**62, None, None), (None, None, 3, None, None)]
    table = spark.createDataFrame(rows, "d double, s string, `n.n` long, b binary, t boolean").selectExpr("*", "timestamp_ntz'2024-07-01 00:00:00' AS at")
    got = {r.column_name: tuple(r)[2:] for r in discovery.column_profile(table, "made_up").collect()}
    assert got["d"][:8] == (5, 3, 2, 2, 0.0, 1.5, 0.5, 1.5)
    assert got["s"] == (5, 4, 3, 2, None, None, None, None, None, None)
    assert got["n.n"][:6] == (5, 4, 2, 3, 3.0, 2.0**62)
    assert got["b"][:4] == (5, 2, 1, 2) and got["t"][:4] == (5, 1, 1, 1)
    assert got["at"][:4] == (5, 5, 1, 5) and got["at"][8] == dt.datetime(2024, 7, 1)
    empty = {r.column_name: tuple(r)[2:] for r in discovery.column_profile(table.limit(0), "made_up").collect()}
    assert set(empty) == set(got) and set(empty.values()) == {(0, 0, 0, 0, None, None, None, None, None, None)}


def test_column_profile_reads_zoneless_times_as_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = discovery.column_profile(spark.sql("SELECT timestamp_ntz'2024-07-01 00:00:00' AS at"), "t").selectExpr("unix_seconds(first_time) AS s").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp())


def test_silent_windows_count_as_zero(spark):
    # Made-up events: ten at noon on each of eight days, none on the ninth, one on the tenth.
    days = [(d, 10) for d in range(1, 9)] + [(10, 1)]
    rows = [("X", dt.datetime(2024, 1, d, 12, n)) for d, count in days for n in range(count)] + [(None, dt.datetime(2024, 1, 11))]
    counts = baselines.window_counts(spark.createDataFrame(rows, "country string, timeField timestamp"))
    got = {(r.window_start, r.country): r for r in baselines.volume_anomalies(counts).collect()}
    noon = lambda d: got[(dt.datetime(2024, 1, d, 12), "X")]
    assert (noon(8).events, noon(8).baseline_mean, noon(8).baseline_stddev, noon(8).score) == (10, 10.0, 0.0, None)
    assert (noon(9).events, noon(9).baseline_mean, noon(9).score) == (0, 10.0, None)
    assert noon(10).events == 1 and abs(noon(10).baseline_mean - 60 / 7) < 1e-12 and noon(10).score < -2
    assert sum(r.events for (start, _), r in got.items() if start == dt.datetime(2024, 1, 3, 12)) == 10
    assert max(r.window_end for r in got.values()) <= dt.datetime(2024, 1, 11)


def test_volume_anomalies_match_reference_sql(spark, sf001):
    compare_with_sql(discovery_reports.volume_anomalies(spark, sf001), discovery_reports.VOLUME_ANOMALIES_SQL, sf001)
