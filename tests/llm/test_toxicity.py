"""Toxicity scoring on made-up texts, some with invented insults that only the labels reveal."""

from __future__ import annotations

import pytest

from meterline.llm import toxicity

NEUTRAL = "tree river stone light cloud paper table window garden letter morning winter road bread music".split()
INVENTED = ["grobnik", "flurzat"]


def texts(rng, count):
    rows = []
    for i in range(count):
        words, toxic = rng.choices(NEUTRAL, k=30), i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(INVENTED)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    import random

    rows = spark.createDataFrame(texts(random.Random(3), 400), "doc_id long, text string, toxic int")
    return toxicity.train(rows, rows.select("doc_id", "toxic"), trees=5)


def test_invented_insults_are_learned(spark, rng, trained):
    rows = spark.createDataFrame(texts(rng, 120), "doc_id long, text string, toxic int")
    found = toxicity.score(rows, trained).collect()
    assert all((row["score"] >= 0.5) == bool(row["toxic"]) and 0 <= row["score"] <= 1 for row in found)
    assert set(INVENTED) <= trained.lexicon.keys()


def test_odd_rows_are_scored(spark, trained):
    rows = [(1, None, 9.0, "a"), (2, "", 9.0, "a"), (2, "", 9.0, "a"), (None, "you grobnik " * 50_000, 9.0, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, prediction string")
    found = toxicity.score(docs, trained).collect()
    assert len(found) == 4
    assert [row["score"] >= 0.5 for row in sorted(found, key=lambda row: row["doc_id"] or 9)] == [False] * 3 + [True]
    assert found[0]["prediction"] == "a"


def test_without_both_labels_the_base_rate_is_the_score(spark):
    docs = spark.createDataFrame([(1, "tree"), (2, None)], "doc_id long, text string")
    for labels, rate in (([], 0.0), ([(1, 1)], 1.0), ([(1, None), (None, 1)], 0.0)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [row["score"] for row in toxicity.score(docs, model).collect()] == [rate, rate]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_features_see_shouting_disguise_and_address():
    plain = toxicity._features("some words about a tree", {}, -1)
    rude = toxicity._features("YOU ARE an idiot, st*pid!!", {}, -1)
    assert plain[:7] == [0.0] * 7
    assert rude[0] == 1 and rude[6] > 0 and rude[7] > plain[7] and rude[8] > 0 and rude[9] > 0


def test_jobs_find_held_out_toxic_documents(spark, tables):
    found = toxicity.document_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert sum(row["predicted"] == row["toxic"] for row in rows) >= 0.9 * len(rows)
