"""Job descriptions, late-drop accounting and index maintenance."""

from pyspark.sql import functions as F

from tests.oracle import compare_with_sql
from tidemark.plans import index_jobs, topic_reports


def test_late_drop_report(spark, sf001):
    compare_with_sql(topic_reports.late_drop_report(spark, sf001), topic_reports.LATE_DROP_REPORT_SQL, sf001)


def test_index_dedupe(spark, sf001):
    compare_with_sql(index_jobs.index_dedupe(spark, sf001), index_jobs.INDEX_DEDUPE_SQL, sf001)


def test_index_coverage(spark, sf001):
    compare_with_sql(index_jobs.index_coverage(spark, sf001), index_jobs.INDEX_COVERAGE_SQL, sf001)


def test_index_documents_ids_repeat_and_keep_nulls(spark, sf001):
    a = index_jobs.index_documents(spark, sf001)
    b = index_jobs.index_documents(spark, sf001)
    assert a.select("doc_id").distinct().count() == a.count()
    assert sorted(r.doc_id for r in a.select("doc_id").collect()) == sorted(
        r.doc_id for r in b.select("doc_id").collect()
    )
    null_country = a.where(F.col("country").isNull()).first()
    assert null_country is not None and '"country":null' in null_country.doc


def test_index_upsert_replaces_copies(spark, sf001):
    merged = index_jobs.index_upsert(spark, sf001)
    key = ["job_name", "window_start", "window_end", "country"]
    fresh = merged.where("job_name = 'job1_fixed'")
    dup = merged.groupBy(*key).count().where("count > 1")
    assert dup.where("job_name = 'job1_fixed'").count() == 0
    assert fresh.count() == index_jobs.index_documents(spark, sf001).count()
    old = index_jobs.metric_index(spark, sf001).where("job_name = 'job1'")
    assert merged.where("job_name = 'job1'").count() == old.count()


def test_delay_sweep_agrees_with_late_drop_report(spark, sf001):
    """The 30-minute row of the sweep equals the daily report's totals."""
    sweep = {r.delay_minutes: r for r in topic_reports.watermark_delay_sweep(spark, sf001).collect()}
    daily = topic_reports.late_drop_report(spark, sf001).agg(
        F.sum("events").alias("e"), F.sum("dropped_memberships").alias("m"), F.sum("fully_dropped").alias("f")
    ).first()
    assert (sweep[30].events, sweep[30].dropped_memberships, sweep[30].fully_dropped) == (daily.e, daily.m, daily.f)
    drops = [sweep[d].dropped_memberships for d in sorted(sweep)]
    assert drops == sorted(drops, reverse=True)


def test_partition_skew_report(spark, sf001):
    compare_with_sql(
        topic_reports.partition_skew_report(spark, sf001), topic_reports.PARTITION_SKEW_REPORT_SQL, sf001
    )


def test_index_reconcile(spark, sf001):
    df = index_jobs.index_reconcile(spark, sf001)
    compare_with_sql(df, index_jobs.INDEX_RECONCILE_SQL, sf001)
    assert df.where("fresh_count is null and indexed_count is null").count() == 0


def test_late_event_detail_adds_up_to_the_daily_report(spark, sf001):
    detail = topic_reports.late_event_detail(spark, sf001)
    per_day = detail.groupBy("day").agg(
        F.sum(F.size("missed_windows")).alias("m"), F.sum(F.when(F.col("kept_windows") == 0, 1).otherwise(0)).alias("f")
    )
    report = topic_reports.late_drop_report(spark, sf001).where("dropped_memberships > 0")
    got = {r.day: (r.m, r.f) for r in per_day.collect()}
    want = {r.day: (r.dropped_memberships, r.fully_dropped) for r in report.collect()}
    assert got == want and len(got) > 0
    bad = detail.where(F.exists("missed_windows", lambda w: (w["end"] <= w["start"]) | (F.col("timeField") < w["start"]) | (F.col("timeField") >= w["end"])))
    assert bad.count() == 0
