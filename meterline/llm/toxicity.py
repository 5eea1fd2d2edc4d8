"""Score whole texts for toxicity with boosted trees over a few dense features.

The features are densities of insulting words, how close these stand to a word
that addresses the reader, and rates of capitals, exclamation and disguised
spelling. Insulting words come from a short list of common ones and from the
labelled texts: a learned word is one that toxic texts hold far more often than
chance allows, and its weight is the log of how much more often. Isotonic
regression on texts that the trees have not seen turns their output into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from meterline.llm.columns import append_columns
from meterline.sources.tables import read_table
from meterline.workspace import stored

#: Common insults, in English, German, French and Spanish.
INSULTS = frozenset(
    """
    bastard clown disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic scum stupid trash ugly
    vermin worthless
    abschaum arschloch blödmann depp dummkopf idioten schwachkopf trottel widerlich
    abruti connard crétin débile imbécile minable ordure salaud
    asqueroso basura cabrón escoria estúpido idiota imbécil inútil
    """.split()
)
#: Words that address the reader, in the same languages.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split()
)
NEAR_WORDS = 5
#: Labelled texts in each of these parts are described by a lexicon learned from the other parts.
LEXICON_PARTS = 4
#: Toxic texts that must hold a word, and standard deviations above chance, before it counts as learned.
LEAST_TEXTS = 5
LEAST_SURPRISE = 4.0

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][@$*#!|0-9]+[^\W\d_]")


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, trees over the features, and the calibration of the trees' output.

    Without both kinds of label there are no trees, and every text gets ``base_rate``.
    """

    lexicon: dict[str, tuple[float, ...]]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, trees: int = 20) -> ToxicityModel:
    """Fit a model on ``docs`` that have a ``toxic`` label (0 or 1) in ``labels``.

    About ``max_rows`` labelled documents are used, chosen by a hash of their id,
    so the labels that are sent to every task and the lexicon stay small. Of
    several labels for one document the highest counts; null labels, ids and
    texts are left out.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, max_rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(LEXICON_PARTS)).cast("int")
    rows = stored(
        docs.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "label", part.alias("part")),
        "toxicity_rows",
    )
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    base_rate = toxic / total if total else 0.0
    if not 0 < toxic < total:
        return ToxicityModel({}, base_rate)
    lexicon = _learn_lexicon(rows)
    described = stored(_describe(rows, lexicon, ["label", "doc_id"], "text", "part"), "toxicity_features")
    calibrating = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0
    fitted = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=7
    ).fit(_vectors(described.where(~calibrating)))
    margins = _margins(fitted, _vectors(described.where(calibrating)))
    if margins.isEmpty():
        margins = _margins(fitted, _vectors(described))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins.select("margin", "label"))
    return ToxicityModel(lexicon, base_rate, fitted, calibration)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1; ``keep`` names the columns to return (default: all).

    Null and empty texts are scored too, as texts without any insult.
    """
    kept = [name for name in (docs.columns if keep is None else keep) if name != "score"]
    if model.trees is None:
        return docs.select(*kept, F.lit(model.base_rate).alias("score"))
    # Plain names, so that no column of the input meets one that the model adds.
    numbered = {name: f"kept_{i}" for i, name in enumerate(dict.fromkeys([*kept, "text"]))}
    plain = docs.select(*(docs[name].alias(number) for name, number in numbered.items()))
    described = _describe(plain, model.lexicon, [numbered[name] for name in kept], numbered["text"])
    calibrated = model.calibration.setPredictionCol("calibrated").transform(_margins(model.trees, _vectors(described)))
    bounded = F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0))
    return calibrated.select(*(F.col(numbered[name]).alias(name) for name in kept), bounded.alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that saw the labels of four fifths of them.

    ``held_out`` marks the documents whose label took no part in the training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score(docs, model, keep=["doc_id", "held_out"]).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _learn_lexicon(rows: DataFrame) -> dict[str, tuple[float, ...]]:
    """Weights of the words that mark toxic texts.

    The last weight counts all rows; weight ``p`` leaves out the rows of part ``p``,
    so a training text is never described by what its own label taught.
    """
    counted = rows.mapInArrow(_count_texts, "word string, part int, toxic long, clean long")
    words = (
        counted.groupBy("word", "part")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("part", "toxic", "clean")).alias("parts"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= LEAST_TEXTS)
        .select("word", "parts")
    )
    sizes = np.zeros((LEXICON_PARTS, 2))
    is_toxic = F.col("label") > 0
    per_part = rows.groupBy("part").agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    for row in per_part.collect():
        sizes[row["part"]] = row["toxic"], row["clean"]
    lexicon = {}
    table = words.toArrow()
    for word, parts in zip(table["word"].to_pylist(), table["parts"].to_pylist()):
        counts = np.zeros((LEXICON_PARTS, 2))
        for x in parts:
            counts[x["part"]] = x["toxic"], x["clean"]
        seen = [(counts.sum(0) - counts[p], sizes.sum(0) - sizes[p]) for p in range(LEXICON_PARTS)]
        weights = tuple(_weight(*own, *of) for own, of in [*seen, (counts.sum(0), sizes.sum(0))])
        if any(weights):
            lexicon[word] = weights
    return lexicon


def _weight(toxic: float, clean: float, toxic_texts: float, clean_texts: float) -> float:
    """Log ratio of a word's rates in toxic and clean texts; 0 if chance could explain it."""
    expected = (toxic + clean) * toxic_texts / max(toxic_texts + clean_texts, 1)
    if toxic < LEAST_TEXTS or toxic - expected < LEAST_SURPRISE * math.sqrt(expected):
        return 0.0
    return math.log((toxic + 0.5) / (toxic_texts + 1)) - math.log((clean + 0.5) / (clean_texts + 1))


def _count_texts(batches):
    """Number of toxic and of clean texts that hold each word, added up per batch."""
    for batch in batches:
        counts = Counter()
        for text, label, part in zip(*(batch.column(name).to_pylist() for name in ("text", "label", "part"))):
            counts.update((word, part, label > 0) for word in set(_WORD.findall(text.lower())))
        keys = list(dict.fromkeys((word, part) for word, part, _ in counts))
        columns = [[word for word, _ in keys], [part for _, part in keys]]
        columns += [[counts[(*key, toxic)] for key in keys] for toxic in (True, False)]
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, kinds)], names=["word", "part", "toxic", "clean"]
        )


def _features(text: str | None, lexicon: dict[str, tuple[float, ...]], part: int) -> list[float]:
    """Dense features of a text; ``part`` says which weights of the lexicon hold for it."""
    text = text or ""
    words = _WORD.findall(text.lower())
    size = max(len(words), 1)
    learned, near, listed = [], 0, 0
    if not (lexicon.keys().isdisjoint(words) and INSULTS.isdisjoint(words)):
        for place, word in enumerate(words):
            weight = lexicon[word][part] if word in lexicon else 0.0
            if weight or word in INSULTS:
                learned.append(weight)
                listed += word in INSULTS
                around = words[max(0, place - NEAR_WORDS) : place + NEAR_WORDS + 1]
                near += not SECOND_PERSON.isdisjoint(around)
    chars = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    capitals, small = int(chars[65:91].sum()), int(chars[97:123].sum())
    return [
        float(listed),
        listed / size,
        sum(learned),
        sum(learned) / size,
        max(learned, default=0.0),
        float(len(learned)),
        near / size,
        capitals / max(capitals + small, 1),
        (chars[ord("!")] + chars[ord("?")]) / max(len(text), 1),
        len(_DISGUISED.findall(text)) / size,
        math.log1p(len(words)),
    ]


def _describe(
    docs: DataFrame, lexicon: dict[str, tuple[float, ...]], keep: list[str], text: str, part: str | None = None
) -> DataFrame:
    """``keep`` plus the ``features`` of each text; rows of the training have a ``part``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(texts, parts=None):
        return [[_features(t, shared.value, p) for t, p in zip(texts, parts or [-1] * len(texts))]]

    fields = [StructField("features", ArrayType(DoubleType()))]
    return append_columns(docs, [text, part] if part else [text], fields, compute, keep)


def _vectors(described: DataFrame) -> DataFrame:
    return described.withColumn("vector", array_to_vector("features"))


def _margins(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    """The trees' summed output per row, before it is turned into a probability."""
    return trees.transform(vectors).withColumn("margin", vector_to_array("rawPrediction")[1])
