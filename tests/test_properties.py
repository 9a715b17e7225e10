"""Properties: encode then decode is the identity; windows fan out exactly."""

import datetime as dt
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.decode import decode_payloads
from tidemark.functions.encode import encode_messages
from tidemark.operators.metrics import window_totals

SCHEMA = "id STRING, timeField TIMESTAMP, amount FLOAT, country STRING"

# Generated rows are made up for the test (random Unicode text, times, floats).
texts = st.one_of(st.none(), st.text(min_size=0, max_size=12))
millis = st.one_of(
    st.none(),
    st.integers(min_value=-2_000_000_000_000, max_value=4_000_000_000_000).map(
        lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    ),
)
float32 = st.one_of(
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
rows = st.lists(st.tuples(texts, millis, float32, texts), min_size=1, max_size=40)


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_encode_decode_round_trip(spark, data):
    events = spark.createDataFrame(data, SCHEMA)
    encoded = encode_messages(events)
    assert encoded.where(F.col("id").isNull() != F.col("key").isNull()).count() == 0
    decoded = decode_payloads(encoded.select("value"), "id STRING, timeField BIGINT, amount FLOAT, country STRING")
    assert decoded.where("bad").count() == 0
    got = sorted(decoded.drop("bad").collect(), key=repr)
    want = sorted(events.collect(), key=repr)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert all(_f32(r.amount) == r.amount for r in got)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_window_memberships_are_fan_out_times_timed_rows(spark, data):
    events = spark.createDataFrame(data, SCHEMA)
    row = window_totals(events).first()
    assert row.input_rows == len(data)
    assert row.timed_rows == sum(1 for r in data if r[1] is not None)
    assert row.memberships == 3 * row.timed_rows
