"""Building-block queries over the sample tables, checked against DuckDB."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare_with_sql
from tidemark.plans import operator_queries as oq
from tidemark.plans import topic_reports as tr

CASES = [
    (oq.decode_payload, oq.DECODE_PAYLOAD_SQL),
    (oq.flatten_struct, tr.FLATTEN_STRUCT_SQL),
    (oq.sliding_window, oq.SLIDING_WINDOW_SQL),
    (oq.tumbling_window, oq.TUMBLING_WINDOW_SQL),
    (oq.window_group_by, oq.WINDOW_GROUP_BY_SQL),
    (oq.count_ids, oq.COUNT_IDS_SQL),
    (oq.amount_stats, oq.AMOUNT_STATS_SQL),
    (oq.duplicate_ids, oq.DUPLICATE_IDS_SQL),
    (oq.select_metrics, oq.SELECT_METRICS_SQL),
    (oq.stream_source, oq.STREAM_SOURCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    compare_with_sql(query(spark, sf001), sql, sf001)


def test_epoch_millis_columns_agree(spark, sf001):
    df = oq.decode_epoch_millis(spark, sf001)
    assert df.count() == tr.messages(spark, sf001).count()
    bad = df.where(F.col("timeField").isNotNull() & (F.unix_millis("timeField") != F.col("epoch_millis")))
    assert bad.count() == 0


def test_parse_json_struct(spark, sf001):
    df = oq.parse_json(spark, sf001)
    assert [f.name for f in df.schema["json"].dataType.fields] == ["id", "timeField", "amount", "country"]


def test_output_modes(spark, sf001):
    df = oq.output_modes(spark, sf001)
    counts = {r["mode"]: r["count"] for r in df.groupBy("mode").count().collect()}
    assert counts["update"] == counts["complete"] >= counts["append"] > 0
