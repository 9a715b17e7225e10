"""Jobs over the metrics index (``metric_index``) and the documents that feed it.

Every function takes ``(spark, base_dir)``. Fresh metrics are the shipped
job's profile of the topic records (every window), materialised once in the
shared work folder and reused by every output derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import index as idx
from tidemark.plans.event_reports import SHIPPED_JOB
from tidemark.plans.jobs import run_batch_job_on_messages
from tidemark.plans.topic_reports import DECODED_MESSAGES_CTE
from tidemark.session import run_folder
from tidemark.sources.topic import read_table

INDEX_COLUMNS = idx.INDEX_COLUMNS


def metric_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_index")


def fresh_documents(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """The shipped job's metrics as index documents, written once and read back.

    Documents land both as a typed table and as JSON lines (one document per
    line with its id), the file-backed form of an index write by ``doc_id``.
    """
    metrics = run_batch_job_on_messages(spark, SHIPPED_JOB, read_table(spark, base_dir, "messages"))
    docs = idx.index_documents(metrics, SHIPPED_JOB.job_name)
    docs.write.mode("overwrite").parquet(f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    # Ids are hexadecimal digests, so they need no JSON escaping.
    line = F.format_string('{"_id":"%s","_source":%s}', F.col("doc_id"), F.col("doc"))
    written.select(line.alias("value")).write.mode("overwrite").text(f"{folder}/documents_jsonl")
    return written


def index_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window metrics as search-index documents with repeatable ids, nulls kept."""
    return fresh_documents(spark, base_dir, run_folder(spark, "index_documents"))


def index_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge fresh metrics into the index, replacing all older copies of each document."""
    folder = run_folder(spark, "index_upsert")
    fresh = fresh_documents(spark, base_dir, folder)
    merged = idx.index_upsert(metric_index(spark, base_dir), fresh)
    merged.write.mode("overwrite").parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def index_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the index: one document per job, window and country."""
    folder = run_folder(spark, "index_dedupe")
    kept = idx.index_dedupe(metric_index(spark, base_dir))
    kept.write.mode("overwrite").parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def index_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index documents of the shipped job whose counts differ from a recount over the topic.

    Windows written before late events arrived, lost or extra documents and
    resent copies with inflated counts all show up, with both counts.
    """
    fresh = fresh_documents(spark, base_dir, run_folder(spark, "index_reconcile"))
    return idx.index_reconcile(metric_index(spark, base_dir), fresh)


def index_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: documents, distinct windows and groups, resent copies, covered range."""
    return idx.index_coverage(metric_index(spark, base_dir))


# --- reference SQL (DuckDB) -------------------------------------------------

INDEX_DEDUPE_SQL = """
SELECT doc_id, job_name, window_start, window_end, country, count, countUniqueId,
       countUniqueQty, indexed_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY job_name, window_start, window_end, country
           ORDER BY indexed_at DESC, count DESC, doc_id ASC) AS rn
  FROM metric_index
) WHERE rn = 1
"""

INDEX_RECONCILE_SQL = DECODED_MESSAGES_CTE + """, e AS (
  SELECT *, epoch_ms(timeField) AS ms FROM decoded WHERE NOT bad AND timeField IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ms / 14400000) AS BIGINT) - k) * 14400000 AS ws FROM e, range(3) r(k)
), fresh AS (
  SELECT 'job1_fixed' AS job_name, to_timestamp(ws / 1000) AS window_start,
         to_timestamp((ws + 43200000) / 1000) AS window_end, country, count(id) AS fresh_count
  FROM w GROUP BY ws, country
), old AS (SELECT * FROM metric_index WHERE job_name = 'job1_fixed')
SELECT coalesce(old.job_name, fresh.job_name) AS job_name,
       coalesce(old.window_start, fresh.window_start) AS window_start,
       coalesce(old.window_end, fresh.window_end) AS window_end,
       CASE WHEN old.job_name IS NOT NULL THEN old.country ELSE fresh.country END AS country,
       old.doc_id, old.count AS indexed_count, fresh.fresh_count, old.indexed_at,
       fresh.fresh_count - old.count AS difference
FROM old FULL OUTER JOIN fresh
  ON old.job_name = fresh.job_name AND old.window_start = fresh.window_start
 AND old.window_end = fresh.window_end AND old.country IS NOT DISTINCT FROM fresh.country
WHERE old.count IS DISTINCT FROM fresh.fresh_count
"""

INDEX_COVERAGE_SQL = """
SELECT job_name, count(*) AS documents,
       count(DISTINCT (window_start, window_end, country)) AS keys,
       count(*) - count(DISTINCT (window_start, window_end, country)) AS copies,
       count(DISTINCT (window_start, window_end)) AS windows,
       min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) FILTER (WHERE countUniqueQty IS NULL) AS missing_qty,
       max(indexed_at) AS last_indexed
FROM metric_index GROUP BY job_name
"""
