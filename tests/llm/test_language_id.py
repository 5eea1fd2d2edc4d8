"""Language identification on made-up sentences of three languages."""

from __future__ import annotations

from meterline.llm import language_id

WORDS = {
    "en": "the house and the garden are near the old river with many green trees".split(),
    "de": "das haus und der garten sind nahe dem alten fluss mit vielen grünen bäumen".split(),
    "fr": "la maison et le jardin sont près de la vieille rivière avec beaucoup arbres verts".split(),
}
SCHEMA = "doc_id long, text string, lang string"


def sentences(rng, count):
    return [
        (i, " ".join(rng.choices(words, k=12)), lang)
        for i, (lang, words) in enumerate(item for item in WORDS.items() for _ in range(count))
    ]


def test_held_out_texts_get_their_language(spark, rng):
    rows = sentences(rng, 60)
    model = language_id.train(spark.createDataFrame(rows[::2], SCHEMA))
    found = language_id.identify(spark.createDataFrame(rows[1::2], SCHEMA), model).collect()
    assert all(row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in found)


def test_unseen_words_are_scored_by_their_n_grams(spark, rng):
    model = language_id.train(spark.createDataFrame(sentences(rng, 40), SCHEMA))
    unseen = [(1, "gartenhaus bäumenfluss", None), (2, "rivièrejardin vieillemaison", None)]
    found = language_id.identify(spark.createDataFrame(unseen, SCHEMA), model).collect()
    assert {row["doc_id"]: row["lang_pred"] for row in found} == {1: "de", 2: "fr"}


def test_one_short_text_per_language_is_enough_to_tell_them_apart(spark):
    rows = [(i, " ".join(words), lang) for i, (lang, words) in enumerate(WORDS.items())]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert all(row["lang_pred"] == row["lang"] for row in found)


def test_texts_of_unknown_languages_do_not_fit(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = language_id.train(docs.where("lang != 'es' and doc_id % 2 = 0"))
    # Made-up sentences beside the table's own texts.
    others = spark.createDataFrame([(-1, "私は昨日 新しい本を 買いました", "ja"), (-2, "вчера я купил новую книгу", "ru")], SCHEMA)
    rows = language_id.identify(docs.select("doc_id", "text", "lang").where("doc_id % 2 = 1").unionByName(others), model).collect()
    unknown = [row["fit"] >= 0.65 for row in rows if row["lang"] in ("es", "ja", "ru")]
    known = [row["fit"] >= 0.65 for row in rows if row["lang"] in ("de", "en", "fr")]
    assert len(unknown) > 20 and sum(unknown) <= 0.05 * len(unknown)
    assert len(known) > 200 and sum(known) >= 0.99 * len(known)
    assert not any(row["fit"] for row in rows if row["doc_id"] < 0)


def test_odd_rows_have_defined_answers(spark, rng):
    model = language_id.train(spark.createDataFrame([*sentences(rng, 40), (None, None, "en"), (7, "x", None)], SCHEMA))
    rows = [
        (1, None, "old", 1.5),
        (2, "", "old", 1.5),
        (3, "12 34 _ !? ½", "old", 1.5),
        (None, "the garden", "old", 1.5),
        (5, "the garden and the river " * 40_000, "old", 1.5),
        (5, "the garden and the river " * 40_000, "old", 1.5),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double")
    found = language_id.identify(docs, model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score", "fit"]
    answers = [(row["doc_id"], row["lang_pred"], row["score"] > 0) for row in found.collect()]
    known = [(None, "en", True), (5, "en", True), (5, "en", True)]
    assert answers == [(1, "und", False), (2, "und", False), (3, "und", False), *known]


def test_empty_tables(spark, rng):
    nothing = spark.createDataFrame([], SCHEMA)
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0
    some = spark.createDataFrame([(1, "the house", None)], SCHEMA)
    assert language_id.identify(some, language_id.train(some)).first()["lang_pred"] == "und"


def test_jobs_predict_held_out_documents(spark, tables):
    found = language_id.document_languages(spark, tables)
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(row["lang"] == row["lang_pred"] for row in rows) >= 0.97 * len(rows)
