"""From raw documents to a training mixture, one stage after the other.

Each stage takes ``(spark, docs, base_dir)``, works on everything the stage before
it kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import credentials, decontamination, mixing, near_duplicates, toxicity
from tidemark.llm.words import free_name, read_table
from tidemark.session import run_folder

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold. Null and empty texts score as texts without known words."""
    model = toxicity.fit(toxicity.labelled_texts(docs, read_table(spark, base_dir, "labels")))
    score = free_name(docs, "_toxicity")
    return toxicity.score_texts(docs, model, score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class. Null and empty texts are one class."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null and empty texts stay."""
    return decontamination.remove_leaks(docs, read_table(spark, base_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts and recount the characters. Null texts stay null."""
    clean = credentials.redact(docs, credentials.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The texts that the mixture takes, each with the number of its copies and words.

    Rows that repeat an id and text become one row with the copies of all.
    Columns of ``docs`` that are named like the mixture's own are replaced.
    """
    taken_id, taken_key, rows = free_name(docs, "_taken_id"), free_name(docs, "_taken_key"), free_name(docs, "_rows")
    taken = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias(taken_id), F.col("text_key").alias(taken_key)).agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum("copies").alias("copies"), F.sum("taken").alias("taken"), F.count("*").alias(rows)).where("copies > 0")
    same = F.col(taken_id).eqNullSafe(F.col("doc_id")) & (F.col(taken_key) == F.xxhash64("text"))
    found = docs.drop("size", "source_size", "target", "copies", "taken").join(taken, same)
    once = found.where(F.col(rows) > 1).dropDuplicates([taken_id, taken_key])
    return found.where(F.col(rows) == 1).union(once).drop(taken_id, taken_key, rows)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
