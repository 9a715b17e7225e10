"""Results do not depend on the session time zone (all days and windows are UTC)."""

from pyspark.sql import functions as F

from tidemark.plans import activity_reports, event_reports, index_jobs, topic_reports

QUERIES = [
    event_reports.null_profile,
    topic_reports.decode_offset_date,
    topic_reports.late_drop_report,
    topic_reports.event_lag_profile,
    activity_reports.activity_window_profile,
    index_jobs.index_documents,
]


def _rows(df):
    sel = [
        F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c)
        for c, t in df.dtypes
        if c != "doc"
    ]
    return sorted(map(repr, df.select(*sel).collect()))


def test_same_results_in_another_zone(spark, sf001):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        results = {}
        for tz in ("UTC", "America/New_York"):
            spark.conf.set(key, tz)
            results[tz] = [_rows(q(spark, sf001)) for q in QUERIES]
        assert results["UTC"] == results["America/New_York"]
    finally:
        spark.conf.set(key, before)
