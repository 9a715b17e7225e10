"""Clean events of the topic and the account documents built from them.

Every function takes ``(spark, base_dir)`` and reads ``<base_dir>/messages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.decode import EVENT_SCHEMA_DDL, decode_payloads
from tidemark.operators import accounts
from tidemark.operators.topic_audit import RECORD_KEY
from tidemark.plans.topic_reports import DECODED_MESSAGES_CTE, messages, write_decoded
from tidemark.session import run_folder
from tidemark.streaming.sinks import ROW_KEY, DocumentSink


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events table to count and sum over: every event once, however often it was read or sent again."""
    folder = run_folder(spark, "clean_events")
    decoded = decode_payloads(messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=(*RECORD_KEY, "timestamp"), raw_col="raw_value")
    accounts.clean_events(write_decoded(decoded, f"{folder}/decoded")).write.parquet(f"{folder}/events")
    return spark.read.parquet(f"{folder}/events")


def account_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One search document per account with its activity, amounts and main country.

    Documents carry the account's id as theirs, so a new run replaces the older ones.
    """
    folder = run_folder(spark, "account_documents")
    accounts.account_documents(clean_events(spark, base_dir)).write.parquet(f"{folder}/accounts")
    found = spark.read.parquet(f"{folder}/accounts")
    DocumentSink(f"{folder}/documents", "accounts").write_batch(found.withColumn(ROW_KEY, found["id"]), 0)
    return found


# --- reference SQL (DuckDB) -------------------------------------------------

_CLEAN = DECODED_MESSAGES_CTE + """, records AS (
  SELECT topic, "partition", "offset", id, timeField, amount, country, min("timestamp") AS arrival
  FROM decoded WHERE NOT bad GROUP BY ALL
), clean AS (
  SELECT id, timeField, amount, country, count(*) AS records, min(arrival) AS first_arrival
  FROM records WHERE id IS NOT NULL AND timeField IS NOT NULL GROUP BY id, timeField, amount, country
  UNION ALL
  SELECT id, timeField, amount, country, 1, arrival FROM records WHERE id IS NULL OR timeField IS NULL
)
"""

CLEAN_EVENTS_SQL = _CLEAN + "SELECT * FROM clean"

ACCOUNT_DOCUMENTS_SQL = _CLEAN + """, known AS (SELECT * FROM clean WHERE id IS NOT NULL AND timeField IS NOT NULL),
top AS (
  SELECT id, country FROM (SELECT id, country, count(*) AS n FROM known WHERE country IS NOT NULL GROUP BY id, country)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, country) = 1
)
SELECT id, count(*) AS events, count(DISTINCT CAST(timezone('UTC', timeField) AS DATE)) AS active_days,
       min(timeField) AS first_event, max(timeField) AS last_event, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(CAST(amount AS DOUBLE)) AS sum_amount, any_value(top.country) AS top_country
FROM known LEFT JOIN top USING (id) GROUP BY id
"""
