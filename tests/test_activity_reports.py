"""The window profile over the generic activity table, batch and stream."""

from tests.oracle import compare_with_sql
from tidemark.plans import activity_reports as ar


def test_batch_profile(spark, sf001):
    df = ar.activity_window_profile(spark, sf001)
    assert df.count() == 910
    compare_with_sql(df, ar.ACTIVITY_WINDOW_PROFILE_SQL, sf001)


def test_batch_profile_smallest_scale(spark, sf0001):
    assert ar.activity_window_profile(spark, sf0001).count() == 859


def test_stream_profile_closed_windows(spark, sf001):
    df = ar.activity_stream_profile(spark, sf001)
    assert df.count() == 895
    compare_with_sql(df, ar.ACTIVITY_STREAM_PROFILE_SQL, sf001)
