"""Value drift: made-up days worked out by hand, and DuckDB over the sample tables."""

import datetime as dt

import pytest

from tests.oracle import compare_with_sql
from tidemark.operators import drift
from tidemark.plans import drift_reports

FIRST = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "timestamp timestamp, amount float, country string, bad boolean"


def distances(spark, events):
    """Results for made-up events: (day number, amount, country)."""
    rows = [(FIRST + dt.timedelta(days=day), amount, country, False) for day, amount, country in events]
    found = drift.value_drift(drift.daily_value_counts(spark.createDataFrame(rows, SCHEMA)))
    return {((r.day - FIRST.date()).days, r.field): (r.day_values, r.baseline_values, r.distance) for r in found.collect()}


def test_distance_from_the_week_before(spark):
    got = distances(spark, [
        (0, 1.0, "X"), (0, 1.25, "X"), (0, 900.0, None), (0, None, "Y"),
        (7, 1.25, "X"), (7, -3.0, None),
        # Day 0 is eight days back and no longer counts.
        (8, 1.25, None), (8, -3.0, "X"),
    ])
    assert got == {
        (7, "amount"): (2, 3, pytest.approx(0.5)), (7, "country"): (2, 4, pytest.approx(0.25)),
        (8, "amount"): (2, 2, 0.0), (8, "country"): (2, 2, 0.0)}


def test_nothing_in_common_is_one(spark):
    got = distances(spark, [(0, 1.0, "X"), (0, 3e38, "Y"), (1, -1.0, "x"), (1, -3e38, None), (2, None, "X")])
    assert got[1, "amount"][2] == 1.0 and got[1, "country"][2] == 1.0
    # A day without amounts has a distance for its countries only.
    assert (2, "amount") not in got and got[2, "country"] == (1, 4, pytest.approx(0.75))


def test_bad_rows_and_empty_tables(spark):
    only_bad = spark.createDataFrame([(FIRST, 1.0, "X", True)], SCHEMA)
    assert drift.value_drift(drift.daily_value_counts(only_bad)).count() == 0


def test_matches_reference_sql(spark, sf001):
    compare_with_sql(drift_reports.value_drift(spark, sf001), drift_reports.VALUE_DRIFT_SQL, sf001)
