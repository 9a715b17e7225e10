"""Ready-made jobs of the text operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    credentials,
    decontamination,
    html_text,
    language,
    licenses,
    mixing,
    near_duplicates,
    passages,
    phrases,
    repeats,
    toxicity,
    vector_search,
)
from tidemark.llm.words import read_table


def _held_out(parts: int, part: int) -> Column:
    """True for the documents that a fold of the id's checksum keeps away from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds that aren't held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    known = toxicity.labelled_texts(docs, labels.where(~_held_out(3, 1)))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity.fit(known), "score")
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    found = html_text.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate class, named by the smallest document id in it."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, base_dir, "documents"))
    named = classes.groupBy("class_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("class_size"))
    return classes.join(named, "class_id").select("doc_id", F.col("first_id").alias("class_id"), "class_size")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the share of its shingles found."""
    found = decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the pattern finds, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs, credentials.fit(docs)).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in credentials.KINDS[:3]],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur twice or more."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = language.fit(docs.where(~_held_out(4, 2)))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mixture takes each document, and its source's target."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by exact tree search."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5, relax=1.0)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states, and the nearest of them."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of two to four words of every language."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def earlier_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the runs of 13 words that an earlier one holds."""
    found = passages.remove_earlier_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "kept")
