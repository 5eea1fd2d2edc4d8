"""Build packed training sequences from the documents of a tables folder.

Documents without a recognisable language go first, then toxic ones, then all
but one of each group of near-duplicates. What is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import best_fit_packing, language_id, simhash_dedup, toxicity
from meterline.sources.tables import read_table
from meterline.workspace import stored


#: Least share of a text's words that its language accounts for; texts in other languages have about half of that.
LEAST_FIT = 0.65


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents have."""
    named = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = language_id.identify(named, language_id.train(docs), keep=["doc"])
    return found.where(F.col("fit") >= LEAST_FIT).select(*(F.col("doc")[name].alias(name) for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, keep=[*docs.columns]).where(F.col("score") < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and documents without an id."""
    groups = simhash_dedup.near_duplicates(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents and their places in the packed sequences."""
    return best_fit_packing.pack_texts(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has stored."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
