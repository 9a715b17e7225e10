"""The pipeline's stages on small documents made up for the test."""

import hashlib

import pytest

import corpus_pipeline
from tidemark.llm import language, licenses, mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the stages and operators use for themselves.
CLASHES = ["size", "copies", "taken", "text_key", "_id", "_key", "_toxicity", "_leak_id", "license", "lang_pred", "score", "_found", "class_id"]


def words(start, count):
    return " ".join("w" + hashlib.md5(str(n).encode()).hexdigest()[:6] for n in range(start, start + count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Forty toxic and eighty clean documents, a near copy, a leak, a credential and odd rows."""
    base = str(tmp_path_factory.mktemp("tables"))
    texts = {i: f"{words(i * 100, 40)} {'vile scum' if i % 3 == 0 else 'kind folk'}" for i in range(120)}
    texts |= {200: texts[1] + " more", 201: f"{words(90_000, 30)} {words(80_000, 20)}", 202: f"{words(70_000, 30)} password = hunter2hunter2", 203: None, 204: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, words(80_000, 20))], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_pipeline_keeps_clean_documents_once(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = {i for i in range(120) if i % 3}
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert {r.doc_id for r in kept.collect()} == clean | {200, 201, 202, 203, 204}
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, tables)
    # The two texts without words are one class.
    assert {r.doc_id for r in kept.collect()} == clean | {201, 202, 203}
    kept = corpus_pipeline.drop_benchmark_leaks(spark, kept, tables)
    assert {r.doc_id for r in kept.collect()} == clean | {202, 203}
    kept = corpus_pipeline.redact_secrets(spark, kept, tables)
    assert kept.columns == docs.columns and "hunter2" not in kept.where("doc_id = 202").first().text
    mixed = corpus_pipeline.run(spark, tables).toPandas()
    assert set(mixed.doc_id) <= clean | {202, 203} and mixed.doc_id.is_unique
    for _, part in mixed.groupby("source"):
        assert part.taken.sum() == pytest.approx(part.target.iloc[0], rel=0.02)


def test_stages_take_clashing_names_repeated_rows_and_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.union(docs.where("doc_id in (1, 204)"))
    docs = docs.selectExpr("*", *[f"'kept' AS {c}" for c in CLASHES])
    replaced = {"mixture": {"size", "copies", "taken"}}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        assert len(set(out.columns)) == len(out.columns) >= len(docs.columns)
        row = out.where("doc_id = 1").first()
        assert all(row[c] == "kept" for c in CLASHES if c not in replaced.get(name, ()))
        assert stage(spark, docs.limit(0), tables).count() == 0
    mixed = corpus_pipeline.mix(spark, docs, tables)
    assert mixed.count() == mixed.select("doc_id").distinct().count()
    for found in (licenses.find_licenses(docs), language.identify(docs, language.fit(docs))):
        assert len(set(found.columns)) == len(found.columns) and found.count() == docs.count()


def test_small_sources_land_as_near_as_their_documents_allow(spark):
    sizes = {"a": [900, 350, 210, 90, 77, 41, 13], "b": [5000, 40, 30], "c": [100] * 9 + [2500, 700, 333, 58, 3]}
    rows = [(i, " ".join(["w"] * n), s) for s, ns in sizes.items() for i, n in enumerate(ns)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for _, part in found.groupby("source"):
        target, n = part.target.iloc[0], part["size"].tolist()
        whole = int(target / sum(n))
        # Every document is taken ``whole`` times or once more: the best of all choices.
        sums = {whole * sum(n)}
        for size in n if whole < 3 else []:
            sums |= {s + size for s in sums}
        assert abs(part.taken.sum() - target) == pytest.approx(min(abs(s - target) for s in sums), abs=0.5)
