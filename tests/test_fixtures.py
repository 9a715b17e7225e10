"""Small hand-built cases: decoding traps, nulls, window boundaries, crosstab."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.decode import decode_payloads, offset_text_to_date
from tidemark.operators.metrics import window_amount_profile
from tidemark.operators.pivots import crosstab_wide
from tidemark.plans.jobs import run_batch_job
from tidemark.plans.event_reports import SHIPPED_JOB

REFERENCE_EVENT = '{"id":"1","timeField":1451288431000,"amount":-37.97,"country":"SPAIN"}'
SCHEMA = "id STRING, timeField BIGINT, amount FLOAT, country STRING"


def decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n INT, value STRING")
    return {r.n: r for r in decode_payloads(df, SCHEMA, keep=("n",)).collect()}


def test_reference_event_decodes_as_milliseconds(spark):
    row = decode(spark, [REFERENCE_EVENT])[0]
    assert row.id == "1" and row.country == "SPAIN" and not row.bad
    assert row.timeField == dt.datetime(2015, 12, 28, 7, 40, 31)
    assert abs(row.amount - (-37.97)) < 1e-5


def test_reference_event_profile(spark):
    events = spark.createDataFrame(
        [("1", dt.datetime(2015, 12, 28, 7, 40, 31), -37.97, "SPAIN")],
        "id STRING, timeField TIMESTAMP, amount FLOAT, country STRING",
    )
    rows = sorted(run_batch_job(spark, SHIPPED_JOB, events).collect(), key=lambda r: r.window.start)
    assert [r.window.start for r in rows] == [
        dt.datetime(2015, 12, 27, 20), dt.datetime(2015, 12, 28, 0), dt.datetime(2015, 12, 28, 4)
    ]
    assert all(r["count"] == 1 and r.countUniqueId == 1 and r.country == "SPAIN" for r in rows)
    prof = window_amount_profile(events).collect()
    assert all(r.sum_amount == -37.970001220703125 for r in prof)


def test_decoding_traps(spark):
    # Payloads below are made up for the test, including the broken ones.
    got = decode(spark, [
        '{"id":2,"timeField":"2015-12-28T07:40:31Z","amount":1,"x":1}',
        '{"id":"3","timeField":1451288431,"amount":"abc","country":"X"}',
        '{"ID":"4"}', '[{"id":"5"}]', "{}", "not json", "", None,
        '{"id":"6","timeField":"1451288431000"}',
        '{"id":"7","timeField":9223372036854775807,"amount":"12.50"}',
        '{"id":"8","timeField":1451288431000.0,"country":" CURAÇAO "}',
        '{"id":"9","timeField":14512',
        '{"id":true,"country":5}',
    ])
    assert (got[0].id, got[0].timeField, got[0].amount, got[0].country, got[0].bad) == ("2", None, 1.0, None, False)
    assert got[1].timeField == dt.datetime(1970, 1, 17, 19, 8, 8, 431000)  # seconds are not guessed
    assert got[1].amount is None and got[1].country == "X"
    assert got[2].id is None and not got[2].bad  # keys are case-sensitive
    assert got[3].bad and got[5].bad and got[6].bad and got[7].bad and got[11].bad
    assert not got[4].bad and got[4].id is None
    assert got[8].timeField is None  # quoted epoch
    assert got[9].timeField is None and got[9].amount is None  # out of range, text amount
    assert got[10].timeField is None and got[10].country == " CURAÇAO "
    assert got[12].id is None and got[12].country is None
    assert all(getattr(got[i], f) is None for i in (3, 5, 6, 7, 11) for f in ("id", "timeField", "amount", "country"))


def test_only_whole_objects_decode(spark):
    # Payloads made up for the test: one object with something around it.
    end = '{"_end":"1"}'
    broken = ['{"id":"a"}]', '{"id":"a"}] trailing', '{"id":"a"}],[{"id":"b"}', '{"id":"a"},' + end, '{"id":"a"},' + end + "],[", '{"id":"a"} x', "1", "null", '"a"', '{"id":"a"},', ',{"id":"a"}', "{'id':'a'}"]
    assert all(r.bad and r.id is None for r in decode(spark, broken).values())
    whole = ['{"id":"a"}', ' {"id":"a"}\n', '{"id":"a","_end":5}', '{"id":"a","note":"]}"}']
    assert all(r.id == "a" and not r.bad for r in decode(spark, whole).values())


def test_numbers_keep_their_spelling(spark):
    # Payloads made up for the test.
    cases = {'{"meta":{"id":1.5},"id":2.50}': "2.50", '{"id":-0}': "-0", '{"id":0}': "0", '{"id":1E2}': "1E2", '{"note":"\\"id\\":7.0","id":7.00}': "7.00",
             '{"id":123456789012345678901234567890}': "123456789012345678901234567890", '{"id":12}': "12"}
    assert [r.id for _, r in sorted(decode(spark, list(cases)).items())] == list(cases.values())


def test_offset_dates(spark):
    df = spark.createDataFrame(
        [("2015-12-28T07:40:31+0000",), ("2015-12-28T00:30:00+0100",), ("junk",),
         ("1451288431000",), ("2015-12-28T07:40:31Z",), (None,)],
        "t STRING",
    )
    got = [r.d for r in df.select(offset_text_to_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2015, 12, 28), dt.date(2015, 12, 27), None, None, None, None]


def test_nulls_duplicates_and_boundaries(spark):
    # Made-up rows for the test: repeats, a null id, a null country, a null time.
    t = lambda h, m=0, s=0, us=0: dt.datetime(2024, 1, 2, h, m, s, us)
    events = spark.createDataFrame(
        [("1", t(1), 10.0, "SPAIN"), ("1", t(2), 10.0, "SPAIN"), ("2", t(3, 59, 59, 999000), -4.5, "SPAIN"),
         ("3", t(4), None, "SPAIN"), (None, t(5), 2.5, "SPAIN"), ("4", t(1), 8.0, None),
         ("5", None, 99.0, "SPAIN")],
        "id STRING, timeField TIMESTAMP, amount DOUBLE, country STRING",
    )
    got = {
        (r.window_start, r.country): (r.rows, r.ids, r.distinct_ids, r.duplicate_ids, r.min_amount,
                                      r.max_amount, r.sum_amount, r.avg_amount, r.distinct_amounts)
        for r in window_amount_profile(events).collect()
    }
    d = dt.datetime
    null_row = (1, 1, 1, 0, 8.0, 8.0, 8.0, 8.0, 1)
    want = {
        (d(2024, 1, 1, 16), None): null_row,
        (d(2024, 1, 1, 16), "SPAIN"): (3, 3, 2, 1, -4.5, 10.0, 15.5, 15.5 / 3, 2),
        (d(2024, 1, 1, 20), None): null_row,
        (d(2024, 1, 1, 20), "SPAIN"): (5, 4, 3, 1, -4.5, 10.0, 18.0, 4.5, 3),
        (d(2024, 1, 2, 0), None): null_row,
        (d(2024, 1, 2, 0), "SPAIN"): (5, 4, 3, 1, -4.5, 10.0, 18.0, 4.5, 3),
        (d(2024, 1, 2, 4), "SPAIN"): (2, 1, 1, 0, 2.5, 2.5, 2.5, 2.5, 1),
    }
    assert got == want


def test_crosstab_labels_and_zero_fill(spark):
    df = spark.createDataFrame(
        [("SPAIN", "1"), ("SPAIN", "1"), ("SPAIN", "2"), ("FRANCE", "2"), ("FRANCE", None), (None, "3")],
        "country STRING, id STRING",
    )
    ct = crosstab_wide(df, "country", "id", ["1", "2", "3", None])
    assert ct.columns == ["country_id", "1", "2", "3", "null"]
    got = {r[0]: tuple(r[1:]) for r in ct.collect()}
    assert got == {"SPAIN": (2, 1, 0, 0), "FRANCE": (0, 1, 0, 1), "null": (0, 0, 1, 0)}


def test_number_literal_kept_in_string_fields(spark):
    # Made-up payloads: a decimal time, and a note quoting the key inside a string.
    df = spark.createDataFrame(
        [('{"note":"\\"timeField\\":9.9","timeField":1740798773266.0}',), ('{"timeField":1.50e3}',)],
        "value STRING",
    )
    got = [r.timeField for r in decode_payloads(df, "timeField STRING", time_fields=()).collect()]
    assert got == ["1740798773266.0", "1.50e3"]


def test_only_one_whole_json_object_is_a_good_payload(spark):
    # Payloads made up for the test.
    bad = ['{"id":"a"} trailing', '{"id":"a"}}', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}", '{"id":"a","amount":NaN}', '[{"id":"a"}]', "null", " "]
    good = ['{"id":"a"}', ' {"id":"a","more":[1,{"x":2}]} ', "{}"]
    df = spark.createDataFrame([(x,) for x in bad + good], "value STRING")
    got = {r.raw: r.bad for r in decode_payloads(df, raw_col="raw").collect()}
    assert [x for x in bad if not got[x]] == [] and [x for x in good if got[x]] == []
