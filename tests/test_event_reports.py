"""Reports over the typed event table, checked against DuckDB at sf0.01."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare_with_sql
from tidemark.operators import metrics
from tidemark.plans import event_reports as er

CASES = [
    (er.window_amount_profile, er.WINDOW_AMOUNT_PROFILE_SQL),
    (er.aggregate_expressions, er.AGGREGATE_EXPRESSIONS_SQL),
    (er.duplicate_id_detail, er.DUPLICATE_ID_DETAIL_SQL),
    (er.window_totals, er.WINDOW_TOTALS_SQL),
    (er.window_pivot, er.WINDOW_PIVOT_SQL),
    (er.dense_sliding_profile, er.DENSE_SLIDING_PROFILE_SQL),
    (er.null_profile, er.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    compare_with_sql(query(spark, sf001), sql, sf001)


def test_duplicates_law(spark, sf001):
    """Sum of (occurrences - 1) per group equals the profile's duplicate ids."""
    detail = er.duplicate_id_detail(spark, sf001).groupBy("window_start", "country").agg(
        F.sum(F.col("occurrences") - 1).alias("d")
    )
    prof = er.window_amount_profile(spark, sf001).where("duplicate_ids > 0").alias("p")
    detail = detail.alias("d")
    cond = (F.col("p.window_start") == F.col("d.window_start")) & F.col("p.country").eqNullSafe(
        F.col("d.country")
    )
    joined = prof.join(detail, cond, "full_outer")
    assert joined.where(~F.col("d.d").eqNullSafe(F.col("p.duplicate_ids"))).count() == 0


def test_memberships_are_three_per_timed_row(spark, sf001):
    row = er.window_totals(spark, sf001).first()
    assert row.memberships == 3 * row.timed_rows
    assert row.input_rows >= row.timed_rows


def test_approx_distinct_within_bound(spark, sf001):
    df = er.approx_distinct_check(spark, sf001)
    assert df.count() > 0
    assert df.where(~F.col("within")).count() == 0


def test_batch_profile_estimates(spark, sf001):
    prof = er.batch_profile(spark, sf001)
    assert prof.columns == ["window", "country", "count", "countUniqueId", "countUniqueQty"]
    exact = er.model_events(spark, sf001).groupBy(
        F.window("timeField", "12 hours", "4 hours").alias("window"), "country"
    ).agg(F.count("id").alias("c"), F.count_distinct("id").alias("i"), F.count_distinct("amount").alias("q"))
    exact = exact.withColumnRenamed("window", "w").withColumnRenamed("country", "k")
    cond = (F.col("window") == F.col("w")) & F.col("country").eqNullSafe(F.col("k"))
    j = prof.join(exact, cond)
    assert j.count() == prof.count() == exact.count()
    bad = j.where(
        (F.col("count") != F.col("c"))
        | (F.abs(F.col("countUniqueId") - F.col("i")) > F.greatest(F.lit(2), F.col("i") * 0.2))
        | (F.abs(F.col("countUniqueQty") - F.col("q")) > F.greatest(F.lit(2), F.col("q") * 0.2))
    )
    assert bad.count() == 0


def test_amount_quantiles_rank_bound(spark, sf001):
    """Each reported quantile is an amount whose rank is near ceil(q * n)."""
    q = er.amount_quantiles(spark, sf001)
    ev = er.model_events(spark, sf001).where("timeField is not null and amount is not null")
    ev = ev.withColumn("day", F.to_date("timeField"))
    for col, p in (("p50_amount", 0.5), ("p95_amount", 0.95)):
        qq = q.select(F.col("day").alias("qd"), F.col("country").alias("qc"), "amounts", col)
        cond = (F.col("day") == F.col("qd")) & F.col("country").eqNullSafe(F.col("qc"))
        j = ev.join(qq, cond, "inner")
        ranks = j.groupBy("day", "country", "amounts", col).agg(
            F.sum(F.when(F.col("amount") < F.col(col), 1).otherwise(0)).alias("lo"),
            F.sum(F.when(F.col("amount") <= F.col(col), 1).otherwise(0)).alias("hi"),
        )
        target = F.ceil(F.col("amounts") * p)
        tol = F.greatest(F.lit(1.0), F.col("amounts") * 0.01)
        ok = (F.col("hi") > F.col("lo")) & (F.col("lo") + 1 <= target + tol) & (F.col("hi") >= target - tol)
        assert ranks.where(~ok).count() == 0
        assert ranks.count() == q.count()


def test_pane_profile_copies_panes_into_windows_without_their_ids(spark):
    events = spark.sql("""
        SELECT * FROM VALUES
          ('a', timestamp'2025-03-01 00:10:00Z', 1.0, 'X'), ('a', timestamp'2025-03-01 00:20:00Z', 2.0, 'X'),
          ('a', timestamp'2025-03-01 01:30:00Z', 4.0, 'X'), (NULL, timestamp'2025-03-01 02:00:00Z', NULL, 'X'),
          ('b', timestamp'2025-03-01 02:00:00Z', NULL, NULL), ('c', NULL, 9.0, 'X')
        AS t(id, timeField, amount, country)""")
    out = metrics.pane_profile(events, duration_hours=2, slide_hours=1)
    got = {(r.country, r.start): (r.rows, r.sum_amount, r.distinct_ids) for r in out.selectExpr("*", "hour(window_start) AS start").collect()}
    assert got == {
        ("X", 23): (2, 3.0, 1), ("X", 0): (3, 7.0, 1), ("X", 1): (2, 4.0, 1), ("X", 2): (1, None, 0),
        (None, 1): (1, None, 1), (None, 2): (1, None, 1),
    }
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    copied = next(line for line in plan.splitlines() if "Generate explode" in line)
    below = plan[plan.index(copied):].splitlines()[1]
    assert "_pane" in below and " id#" not in below
