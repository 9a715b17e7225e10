"""Reports over topic records, checked against DuckDB at sf0.01."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare_with_sql
from tidemark.plans import topic_reports as tr

CASES = [
    (tr.messages_to_events, tr.MESSAGES_TO_EVENTS_SQL),
    (tr.decode_quality_by_hour, tr.DECODE_QUALITY_BY_HOUR_SQL),
    (tr.country_spelling_variants, tr.COUNTRY_SPELLING_VARIANTS_SQL),
    (tr.redelivered_messages, tr.REDELIVERED_MESSAGES_SQL),
    (tr.replayed_events, tr.REPLAYED_EVENTS_SQL),
    (tr.offset_gaps, tr.OFFSET_GAPS_SQL),
    (tr.crosstab, tr.CROSSTAB_SQL),
    (tr.batch_profile_messages, tr.BATCH_PROFILE_MESSAGES_SQL),
    (tr.time_encoding_audit, tr.TIME_ENCODING_AUDIT_SQL),
    (tr.decode_offset_date, tr.DECODE_OFFSET_DATE_SQL),
    (tr.parse_json_schema, tr.PARSE_JSON_SCHEMA_SQL),
    (tr.country_canonical_profile, tr.COUNTRY_CANONICAL_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    compare_with_sql(query(spark, sf001), sql, sf001)


def test_crosstab_rows_add_up(spark, sf001):
    ct = tr.crosstab(spark, sf001)
    total = ct.select(sum(F.col(str(p)) for p in tr.TOPIC_PARTITIONS).alias("t")).agg(F.sum("t")).first()[0]
    events = tr.decoded_messages(spark, sf001).where(~F.col("bad")).count()
    assert total == events


def test_offset_gaps_small_blocks_agree(spark, sf001):
    """Cutting offsets into tiny blocks must not change the gaps found."""
    from tidemark.operators.topic_audit import offset_gaps

    m = tr.messages(spark, sf001)
    a = offset_gaps(m).collect()
    b = offset_gaps(m, block=7).collect()
    assert sorted(a) == sorted(b)
    assert len(a) > 0


def test_canonical_profile_merges_spellings(spark, sf001):
    """Merging spellings keeps every event: row totals equal the raw profile's."""
    raw = tr.batch_profile_messages(spark, sf001)
    merged = tr.country_canonical_profile(spark, sf001)
    assert merged.count() <= raw.count()
    assert merged.agg(F.sum("rows")).first()[0] == raw.agg(F.sum("rows")).first()[0]


EVENT_LAG_EXACT_SQL = tr.DECODED_MESSAGES_CTE + """
SELECT "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(timeField)) / 1e6 > 1800) AS late_records,
       count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(timeField)) / 1e6 < 0) AS ahead_records,
       max((epoch_us("timestamp") - epoch_us(timeField)) / 1e6) AS max_lag_seconds
FROM decoded WHERE NOT bad AND timeField IS NOT NULL GROUP BY 1, 2
"""


def test_event_lag_profile(spark, sf001):
    prof = tr.event_lag_profile(spark, sf001)
    compare_with_sql(prof.drop("p50_lag_seconds", "p99_lag_seconds"), EVENT_LAG_EXACT_SQL, sf001)
    events = tr.decoded_messages(spark, sf001).where("not bad and timeField is not null").select(
        "partition", F.to_date("timestamp").alias("day"),
        ((F.unix_micros("timestamp") - F.unix_micros("timeField")) / 1e6).alias("lag"),
    )
    for col, q in (("p50_lag_seconds", 0.5), ("p99_lag_seconds", 0.99)):
        j = events.join(prof.select("partition", "day", "records", col), ["partition", "day"])
        ranks = j.groupBy("partition", "day", "records", col).agg(
            F.sum(F.when(F.col("lag") < F.col(col), 1).otherwise(0)).alias("lo"),
            F.sum(F.when(F.col("lag") <= F.col(col), 1).otherwise(0)).alias("hi"),
        )
        target = F.ceil(F.col("records") * q)
        tol = F.greatest(F.lit(1.0), F.col("records") * 0.01)
        ok = (F.col("hi") > F.col("lo")) & (F.col("lo") + 1 <= target + tol) & (F.col("hi") >= target - tol)
        assert ranks.count() == prof.count()
        assert ranks.where(~ok).count() == 0
