"""Clean events, account documents and sessions: made-up rows, and DuckDB over the sample tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tidemark.functions.decode import decode_payloads
from tidemark.operators import accounts
from tidemark.plans import topic_reports
from tidemark.session import run_folder
from tidemark.sources.topic import MESSAGE_SCHEMA_DDL

DAY = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def records(spark, events, first=0):
    """Topic records of made-up events: (id, minutes into the day, amount, country)."""
    rows = []
    for n, (id, minutes, amount, country) in enumerate(events):
        at = None if minutes is None else int(DAY.timestamp() * 1000 + minutes * 60_000)
        value = json.dumps({"id": id, "timeField": at, "amount": amount, "country": country}).encode()
        rows.append((None, value, "t", 0, first + n, DAY + dt.timedelta(seconds=first + n), 1))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA_DDL)


def clean(spark, messages):
    return accounts.clean_events(decode_payloads(messages, keep=("topic", "partition", "offset", "timestamp")))


EVENTS = [("a", 1, 2.5, "X"), ("a", 1, 2.5, "X"), ("a", 1, 2.5, "x"), ("a", 1, None, None), ("a", 1, None, None),
          (None, 1, 2.5, "X"), (None, 1, 2.5, "X"), ("b", None, 1.0, "X"), ("b", None, 1.0, "X"), ("a", 1500, 4.0, "x"), ("c", 5, None, None)]


def test_every_event_counts_once(spark):
    once = records(spark, EVENTS)
    got = clean(spark, once)
    assert sorted((str(r.id), str(r.amount), str(r.country), r.records) for r in got.collect()) == sorted([
        ("a", "2.5", "X", 2), ("a", "2.5", "x", 1), ("a", "None", "None", 2), ("None", "2.5", "X", 1), ("None", "2.5", "X", 1),
        ("b", "1.0", "X", 1), ("b", "1.0", "X", 1), ("a", "4.0", "x", 1), ("c", "None", "None", 1)])
    assert sorted(map(str, clean(spark, once.union(once)).collect())) == sorted(map(str, got.collect()))
    assert got.agg(F.sum("records")).first()[0] == len(EVENTS)


def test_account_documents(spark):
    got = {r.id: r for r in accounts.account_documents(clean(spark, records(spark, EVENTS))).collect()}
    assert set(got) == {"a", "c"}
    a = got["a"]
    assert (a.events, a.active_days, a.min_amount, a.max_amount, a.sum_amount, a.top_country) == (4, 2, 2.5, 4.0, 9.0, "x")
    assert (got["c"].events, got["c"].sum_amount, got["c"].top_country) == (1, None, None)
    # Of equally frequent countries the first in code point order counts.
    tie = records(spark, [("t", 1, 1.0, "é"), ("t", 2, 1.0, "z"), ("t", 3, 1.0, None), ("t", 4, 1.0, None), ("t", 5, 1.0, None)])
    assert accounts.account_documents(clean(spark, tie)).first().top_country == "z"


def test_bad_records_keep_their_payload(spark):
    folder = run_folder(spark, "decoded")
    values = spark.createDataFrame([('{"id":"a"}',), ("broken",), (None,)], "value string")  # made up, one broken
    got = topic_reports.write_decoded(decode_payloads(values, raw_col="raw_value"), folder)
    assert got.columns[-1] == "bad" and sorted(r.bad for r in got.collect()) == [False, True, True]
    assert {r.raw_value for r in spark.read.parquet(f"{folder}/bad=true").collect()} == {"broken", None}
