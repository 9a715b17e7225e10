"""Maintenance of the metrics index: documents, upserts, repairs and coverage.

An index document is identified by (job_name, window_start, window_end,
country); null countries match each other and text compares exactly. New
documents carry a repeatable id derived from that identity, so writing the
same metrics twice overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.streaming.sinks import DOC_TIME_FORMAT, document_id, null_safe_match

DOC_KEY = ("job_name", "window_start", "window_end", "country")
INDEX_COLUMNS = (
    "doc_id", "job_name", "window_start", "window_end", "country",
    "count", "countUniqueId", "countUniqueQty", "indexed_at",
)


def index_documents(metrics: DataFrame, job_name: str, key_cols=("country",)) -> DataFrame:
    """One document per metrics row: repeatable ``doc_id`` and JSON ``doc`` with nulls kept."""
    doc = F.to_json(
        F.struct(*[F.col(c) for c in metrics.columns]),
        {"ignoreNullFields": "false", "timestampFormat": DOC_TIME_FORMAT},
    )
    rest = [c for c in metrics.columns if c != "window"]
    return metrics.select(
        document_id(F.lit(job_name), F.col("window"), [F.col(k) for k in key_cols]).alias("doc_id"),
        F.lit(job_name).alias("job_name"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
        doc.alias("doc"),
    )


def index_upsert(existing: DataFrame, fresh: DataFrame, indexed_at=None) -> DataFrame:
    """Merge fresh documents into the index, replacing every older copy.

    Existing documents sharing a fresh document's identity (resent copies
    included) are removed with a null-safe anti-join; all others stay as they
    are. Fresh documents get ``indexed_at`` = the run time.
    """
    stamp = indexed_at if indexed_at is not None else F.current_timestamp()
    new = fresh.select(*[c for c in INDEX_COLUMNS if c != "indexed_at"], stamp.alias("indexed_at"))
    kept = existing.join(new, null_safe_match(existing, new, DOC_KEY), "left_anti")
    return kept.select(*INDEX_COLUMNS).unionByName(new.select(*INDEX_COLUMNS))


def index_dedupe(index: DataFrame) -> DataFrame:
    """Keep one document per identity: latest ``indexed_at``, then larger count, then smaller id.

    ``min_by`` over an ordering struct is a hash aggregate with partial
    aggregation, so even an identity with very many copies stays one row per
    task before the shuffle.
    """
    ordering = F.struct(
        (-F.unix_micros("indexed_at")).alias("t"), (-F.col("count")).alias("c"), F.col("doc_id").alias("d")
    )
    kept = index.groupBy(*DOC_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in INDEX_COLUMNS]), ordering).alias("_doc")
    )
    return kept.select(*[F.col(f"_doc.{c}").alias(c) for c in INDEX_COLUMNS])


def index_coverage(index: DataFrame) -> DataFrame:
    """Per job: documents, distinct keys and windows, copies, window range, freshness."""
    agg = index.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(F.struct("window_start", "window_end", "country")).alias("keys"),
        F.count_distinct(F.struct("window_start", "window_end")).alias("windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.sum(F.when(F.col("countUniqueQty").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_qty"),
        F.max("indexed_at").alias("last_indexed"),
    )
    return agg.select(
        "job_name", "documents", "keys", (F.col("documents") - F.col("keys")).alias("copies"),
        "windows", "first_window", "last_window", "missing_qty", "last_indexed",
    )


def index_reconcile(index: DataFrame, fresh: DataFrame) -> DataFrame:
    """Index documents whose count differs from freshly computed metrics of the same job.

    Documents are matched on (job, window, country), null countries matching
    each other; documents with no fresh counterpart are reported with a null
    fresh count. A full outer join keeps fresh windows missing from the index.
    """
    old = index.select(
        *[F.col(c).alias(f"old_{c}") for c in DOC_KEY], F.col("doc_id"), F.col("count").alias("indexed_count"),
        F.col("indexed_at"),
    )
    new = fresh.select(*[F.col(c).alias(f"new_{c}") for c in DOC_KEY], F.col("count").alias("fresh_count"))
    jobs = fresh.select(F.col("job_name").alias("_job")).distinct()
    old = old.join(jobs, F.col("old_job_name") == F.col("_job"), "left_semi")
    cond = None
    for c in DOC_KEY:
        term = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        cond = term if cond is None else cond & term
    joined = old.join(new, cond, "full_outer")
    pick = [F.coalesce(F.col(f"old_{c}"), F.col(f"new_{c}")).alias(c) for c in DOC_KEY[:3]]
    country = F.when(F.col("old_job_name").isNotNull(), F.col("old_country")).otherwise(F.col("new_country"))
    return joined.where(~F.col("indexed_count").eqNullSafe(F.col("fresh_count"))).select(
        *pick, country.alias("country"), "doc_id", "indexed_count", "fresh_count", "indexed_at",
        (F.col("fresh_count") - F.col("indexed_count")).alias("difference"),
    )
