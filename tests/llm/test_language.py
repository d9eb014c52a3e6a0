import os
import random

from corpus_pipeline import known_language
from movegraph.llm.language import identify, learn_languages
from movegraph.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, folder).collect()
    assert len(rows) == len(labels) and all(0 <= r["score"] <= 1 for r in rows)
    tested = [r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]]
    assert len(tested) > 150 and sum(tested) >= 0.97 * len(tested)


def test_unseen_words_nulls_and_texts_without_letters(spark):
    # Made-up words that follow two spelling habits.
    labelled = spark.createDataFrame([("schlung achtung richtung", "x"), ("lacion nacion racion", "y"), (None, "x"), ("abc", None)], "text string, lang string")
    model = learn_languages(labelled)
    docs = spark.createDataFrame([(1, "dichtung"), (2, "tracion!"), (3, None), (4, "12 + 3"), (5, ""), (6, "½ ² Ⅷ")], "doc_id long, text string")
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", identify(docs, model).alias("f")).collect()}
    assert [found[i]["lang"] for i in range(1, 7)] == ["x", "y", "und", "und", "und", "und"]
    assert found[3]["score"] == 0
    nothing = learn_languages(labelled.limit(0))
    assert docs.select(identify(docs, nothing)["lang"]).distinct().collect() == [("und",)]


def test_two_hundred_languages_make_a_small_model(spark):
    # Made-up languages, each with syllables of its own.
    rng = random.Random(7)
    syllables = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)] for i in range(200)}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(n))
    model = learn_languages(spark.createDataFrame([(text(x, 60), x) for x in syllables], "text string, lang string"), most_terms=60_000)
    assert len(model.languages) == 200 and len(model.more) <= 60_000
    found = model.predict([text(x, 20) for x in syllables])
    assert sum(lang == x for (lang, _), x in zip(found, syllables)) >= 196


def test_an_unlabelled_corpus_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "жук", None), (3, None, None), (4, "12 + 3", None), (5, "", None)], "doc_id long, text string, lang string")
    assert sorted(known_language(spark, docs, "").collect()) == [(1, "some text", None), (2, "жук", None)]
