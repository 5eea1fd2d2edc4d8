"""The stages of the pipeline keep what they should."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_only_what_they_reject(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # Made up: no text, no word, and languages that no document is labelled with.
    odd = [(10**6, None, None, None, None), (10**6 + 1, "1 2 3", "en", "s", 5)]
    odd += [(10**6 + 2, "私は昨日 新しい本を", None, "s", 5), (10**6 + 3, "вчера я купил новую книгу", None, "s", 5)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    known = corpus_pipeline.keep_known_languages(spark, docs, tables)
    assert known.columns == docs.columns and known.where("doc_id >= 1000000").count() == 0
    assert known.count() >= 0.99 * docs.count()

    labels = spark.read.parquet(f"{tables}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, known, tables)
    dropped = labels.join(known.join(clean, "doc_id", "left_anti"), "doc_id")
    assert clean.columns == docs.columns
    assert dropped.where("toxic = 1").count() > 0.6 * labels.where("toxic = 1").count()
    assert dropped.where("toxic = 0").count() < 0.03 * labels.where("toxic = 0").count()

    copied = docs.limit(50).unionByName(docs.limit(50).withColumn("doc_id", docs["doc_id"] + 10**7))
    single = corpus_pipeline.drop_near_duplicates(spark, copied, tables)
    assert single.columns == docs.columns
    assert single.count() <= 50 and single.where("doc_id >= 10000000").count() == 0


def test_run_packs_the_documents_that_are_left(spark, small_tables):
    packed = corpus_pipeline.run(spark, small_tables)
    total = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert 0 < packed.select("doc_id").distinct().count() < total
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_take_an_empty_table_and_rows_without_an_id(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, nothing, tables).columns == nothing.columns
        assert stage(spark, nothing, tables).count() == 0
    assert corpus_pipeline.pack_documents(spark, nothing, tables).count() == 0
    nameless = spark.createDataFrame([(None, "a text"), (1, "another text")], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, nameless, tables).count() == 2
