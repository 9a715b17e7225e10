"""The text operators against brute force, exact sums and small hand-built rows."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import credentials, decontamination, html_text, language, licenses, mixing, near_duplicates, toxicity, vector_search
from tidemark.llm.components import connected_components
from tidemark.llm.words import mix

DOCS = "doc_id long, text string, source string, lang string, extra string"
#: Rows made up for the tests: null, empty, blank, repeated and very long texts.
ODD = [(1, None, None, None, None), (2, "", "a", None, "x"), (2, "", "a", None, "x"), (None, " \n", "b", "en", None), (5, "word " * 50_000, "a", "en", "x")]


def words(seed, count):
    rng = np.random.default_rng(seed)
    return ["w" + hashlib.md5(str(n).encode()).hexdigest()[:5] for n in rng.integers(0, 5000, count)]


def test_signatures_estimate_weighted_jaccard():
    ids = mix(np.arange(1, 401, dtype=np.uint64))
    same = np.mean(near_duplicates.signature(ids[:300], 2000) == near_duplicates.signature(ids[100:], 2000))
    assert same == pytest.approx(0.5, abs=0.05)
    heavy = near_duplicates.signature(ids[:2], 2000, np.array([3.0, 1.0]))
    light = near_duplicates.signature(ids[:2], 2000, np.array([1.5, 1.0]))
    assert np.mean(heavy == light) == pytest.approx(2.5 / 4, abs=0.05)


def test_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    # Made-up texts that differ in one word each.
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[: i % 300], f"own{i}", *words[i % 300 + 1 :]])) for i in range(600)]
    compared, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("class_id").distinct().count() == 1
    assert sum(compared) < 2 * near_duplicates.BANDS * len(rows) < len(rows) * (len(rows) - 1) / 4


def test_near_duplicates_keep_one_of_each_class(spark):
    base, other = words(1, 300), words(2, 300)
    edited = [*base[:150], "changed", *base[151:]]
    rows = [(10, " ".join(base)), (11, " ".join(edited)), (12, " ".join(base).upper()), (13, " ".join(other))]
    docs = spark.createDataFrame([*[(i, t, "a", "en", "x") for i, t in rows], *ODD], DOCS)
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 10 in ids and 13 in ids and 11 not in ids and 12 not in ids and ids.count(2) <= 1
    assert near_duplicates.keep_one_per_class(docs.limit(0)).count() == 0


def test_edited_copies_stay_one_class_by_their_base(spark):
    # Made-up texts: each copy has 0.85 in common with the base, but only about 0.73 with another copy.
    base, rng, rows = words(7, 400), np.random.default_rng(8), []
    for n in range(300):
        copy = list(base)
        for at in rng.choice(np.arange(4, 396, 5), 6, replace=False):
            copy[at] = f"edit{n}x{at}"
        rows.append((n + 1, " ".join(copy), "a", "en", "x"))
    docs = spark.createDataFrame([(0, " ".join(base), "a", "en", "x"), *rows], DOCS)
    assert near_duplicates.near_duplicate_classes(docs).select("class_id").distinct().count() == 1


def test_all_pairs_of_a_bucket_are_compared(spark):
    # Made-up texts: a chain in which only neighbours are similar enough.
    base = words(9, 600)
    rows = [(n, " ".join(base[12 * n : 12 * n + 200]), "a", "en", "x") for n in range(30)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS))
    assert found.select("class_id").distinct().count() == 1


@pytest.mark.parametrize("small", [0, 1000])
def test_components_of_chains_and_stars(spark, small):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), small).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 140)}


def test_benchmark_items_inside_long_documents(spark):
    item, long = words(3, 30), words(4, 5000)
    cut = [*item[:27], "x", "y", "z"]
    rows = [(20, " ".join(long[:2500] + item + long[2500:])), (21, " ".join(long)), (22, " ".join(long + cut)), (23, " ".join(item[:15]))]
    docs = spark.createDataFrame([*[(i, t, "a", "en", "x") for i, t in rows], *ODD], DOCS)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(20, 1): 1.0, (22, 1): pytest.approx(23 / 26)}
    assert decontamination.remove_leaks(docs, bench).count() == docs.count() - 2


def test_secret_patterns_and_learned_formats():
    # Credentials made up for the test.
    hexes = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    text = f'é api_key = "{hexes[0]}" AKIA{"A1" * 8} token: abc secret=token:abcdefg'
    spans = [(text[a:b], k) for a, b, k in credentials.base_spans(text)]
    assert spans == [(f'api_key = "{hexes[0]}', "assign"), (hexes[0], "hex"), ("AKIA" + "A1" * 8, "access")]
    model = credentials.train([("hex", h) for h in hexes])
    assert model.fits(hashlib.sha1(b"new").hexdigest()) and not model.fits("an-ordinary-long-compound-word-2024")
    assert model.spans(None) == [] == model.spans("")


def test_mixture_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 97 + 1)), "abc"[i % 3], "en", "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, *ODD[:4]], DOCS)
    first = mixing.mix_sources(docs, block_rows=200).toPandas()
    assert len(first) == 3004 and (first.taken <= 3 * first["size"]).all()
    for _, part in first[first["size"] > 0].groupby("source"):
        assert part.taken.sum() == pytest.approx(part.target.iloc[0], abs=100)
    again = mixing.mix_sources(docs.repartition(5), block_rows=200).toPandas()
    key = ["doc_id", "text_key", "taken"]
    assert first[key].sort_values(key).to_numpy().tolist()[:3000] == again[key].sort_values(key).to_numpy().tolist()[:3000]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_source_targets_stop_at_three_times_the_size():
    assert mixing.source_targets({"a": 10, "b": 500, None: 490}) == {"a": 30, "b": pytest.approx(970 * 2 / 3), None: pytest.approx(970 / 3)}


def test_toxicity_ignores_which_group_is_named():
    texts = [frozenset(t.split()) for t in ["you idiot women"] * 30 + ["fine day"] * 60 + ["women meet here"] * 3 + ["men meet here"] * 9]
    model = toxicity.train(texts, [1] * 30 + [0] * 72)
    assert model.score("you idiot") > 0.7 > model.score(None)
    assert model.score("women meet here") == pytest.approx(model.score("men meet here"), abs=0.05)


def test_main_text_without_page_furniture():
    page = """<html><head><title>T</title><script>x("</p>")</script></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy.</div>
    <article><h1>Title &amp; more</h1><p><b>First  line,<br>still.<p>Second.</p><aside>Note</aside><div id="comments"><p>Hi!</p></div></article>
    <footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nFirst line, still.\nSecond."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(1500, 8))
    data[700] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    units = data / np.linalg.norm(data, axis=1)[:, None]
    for q in range(0, 1500, 50):
        near = units @ units[q]
        near[q] = -2
        want = np.lexsort((np.arange(1500), -np.round(near, 12)))[:5].tolist()
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_languages_and_licenses(spark):
    rows = [(i, t, "s", lang, "x") for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    docs = spark.createDataFrame([*rows, *ODD, (90, "Some words. Released under the MIT license.", "s", None, "x")], DOCS)
    found = language.identify(docs, language.fit(docs.where("source = 's' and doc_id < 40"))).collect()
    assert {(r.text, r.lang_pred) for r in found if r.doc_id == 0 or r.doc_id == 3} == {("the cat and the dog", "en"), ("der Hund und die Katze", "de")}
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if not (r.text or "").strip())
    assert [r.doc_id for r in licenses.find_licenses(docs).where("license = 'MIT'").collect()] == [90]


def licenses_of(text):
    return licenses.all_licenses(text, *licenses.prepare(licenses.all_templates()), 0.8)


def test_license_statements_wrapped_over_lines():
    assert licenses_of("# Some module.\n# Released under\n# the MIT License.\nimport os") == {"MIT": 1.0}
    assert licenses_of(None) == licenses_of("") == licenses_of("under the bridge of the river") == {}


def test_every_license_of_a_document(spark):
    text = "Released under the MIT License.\nOr, at your option:\nLicensed under the Apache License, Version 2.0."
    found = licenses.find_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(x.license, x.similarity) for x in r.licenses] for r in found] == [[("Apache-2.0", 1.0), ("MIT", 1.0)], []]


def test_full_license_texts_and_headers():
    for name, texts in licenses.all_templates().items():
        for text in texts:
            assert licenses_of(f"Copyright 2020 Someone\n\n{text}\n\nimport os")[name] > 0.97, (name, text[:60])
            assert len(licenses_of(text)) == 1, (name, text[:60], licenses_of(text))


def test_main_text_takes_every_dense_part():
    # Made-up pages.
    told = "A long sentence, with commas, that tells something of the story. "
    links = "".join(f"<div><span>Item {i}</span></div>" for i in range(12))
    texts = [(told * n).strip() for n in (9, 5, 3, 1)]
    page = f"<body><div>{links}</div><div><p>{texts[0]}</div><section><p>{texts[1]}<ul><li>one<li>two</ul></section></body>"
    assert html_text.main_text(page).split("\n") == [texts[0], texts[1], "one", "two"]
    page = f"<body><article><p>{texts[0]}</article><article><p>{texts[3]}</article></body>"
    assert html_text.main_text(page).split("\n") == [texts[0], texts[3]]
    page = f"<body><main><article><p>{texts[3]}</article><p>{texts[0]}<p>{texts[1]}</main></body>"
    assert html_text.main_text(page).split("\n") == [texts[3], texts[0], texts[1]]


def test_learned_formats_find_values_with_few_digits_and_names():
    # Credentials made up for the test.
    rng = np.random.default_rng(3)
    key = lambda signs, n: "".join(rng.choice(list(signs), n))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    model = credentials.train([("access", "AKIA" + key(upper, 16)) for _ in range(200)] + [("assign", key(upper + upper[:26].lower(), 16)) for _ in range(200)])
    keys = ["ASIA" + key(upper, 16) for _ in range(200)]
    found = [k for k in keys if model.spans(f"session_key={k} end") == [(12, 32, "format")]]
    assert len(found) >= 180
    short = [key(upper + upper[:26].lower(), 16) for _ in range(200)]
    assert sum(model.spans(f"see {s}.") == [(4, 20, "format")] for s in short) >= 180
    plain = "INTERNATIONALIZATION incomprehensibilities an-ordinary-long-compound-word-2024 SOME_SETTING_NAME_2 Donaudampfschifffahrt /usr/share/common/files"
    assert model.spans(plain) == []


def test_sketches_tell_similar_texts_from_others():
    ids = mix(np.arange(1, 1001, dtype=np.uint64))
    values = near_duplicates.signatures([ids[:900], ids[100:], ids[500:]], near_duplicates.BANDS * near_duplicates.ROWS)
    sketch = near_duplicates.sketches(values).view(np.uint64)
    fields = lambda row: np.concatenate([(row >> np.uint64(4 * i)) & np.uint64(15) for i in range(16)])
    misses = lambda a, b: int((fields(sketch[a]) != fields(sketch[b])).sum())
    # Similarities of 0.8 and 0.4.
    assert misses(0, 1) <= near_duplicates.SKETCH_MISSES < misses(0, 2)


def test_training_and_scoring_split_words_alike():
    assert toxicity.WORD.findall("हिन्दी, a1b c_d") == ["हिन्दी", "a", "b", "c", "d"]
