"""Identify the language of whole texts by words first, character n-grams second.

A model holds the log frequency of every known word in each language. A text's
score for a language is the sum over its words. A word that the model has not
seen is scored by the longest of its character n-grams that are known: first
those of four characters, then three, two and one. Each term keeps numbers only
for the languages that have it, so a model of many languages stays small.

The best of the known languages need not be the text's own. How many of its words
that language accounts for tells whether it is.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from meterline.llm.columns import append_columns
from meterline.sources.tables import read_table
from meterline.workspace import stored

UNDETERMINED = "und"
LONGEST_GRAM = 4
#: Numbers that a worker remembers for the words of recent texts: one for each word and language.
REMEMBERED = 2_000_000

_WORD = re.compile(r"[^\W\d_]+")
_PREDICTION = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("fit", DoubleType())]


@dataclass(frozen=True)
class Terms:
    """Words or n-grams, and for each the languages that have it, with its log share there above the least one."""

    rows: dict[str, int]
    first: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    least: np.ndarray

    def added(self, rows: list[int], owners: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``count`` owners and each language, the gains of its terms and how many of them the language has."""
        rows = np.array(rows, np.int64)
        spans = self.first[rows + 1] - self.first[rows]
        places = np.repeat(self.first[rows] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        cells = np.repeat(owners, spans) * len(self.least) + self.languages[places]
        shape = count, len(self.least)
        gains, having = np.bincount(cells, self.gains[places], count * len(self.least)), np.bincount(cells, minlength=count * len(self.least))
        return gains.reshape(shape), having.reshape(shape)


@dataclass(frozen=True)
class LanguageModel:
    """The known words and n-grams of some languages, and how common each language is."""

    languages: list[str]
    prior: np.ndarray
    words: Terms
    grams: Terms


def train(docs: DataFrame, docs_per_language: int = 4000, least_count: int = 2, words_per_language: int = 50_000) -> LanguageModel:
    """Fit a model on rows of ``docs`` that have a text and a ``lang``.

    It reads about ``docs_per_language`` whole documents of each language, chosen
    by a hash of their id, so the model has the same size for any corpus. It keeps
    the ``words_per_language`` most frequent words that were seen at least
    ``least_count`` times, and the n-grams of all words, also of those seen once.
    No labelled row gives a model without languages, which answers ``und``.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        nothing = _terms([], [])
        return LanguageModel([], np.zeros(0), nothing, nothing)
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])))
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(position < shares[F.col("lang")]).select("lang", "text")

    schema = "lang string, term string, n long"
    counted = sample.mapInArrow(lambda batches: _count(batches, lambda text: _WORD.findall(text.lower())), schema)
    words = stored(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")), "language_words")
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
    kept = words.where(F.col("n") >= least_count).withColumn("place", F.row_number().over(frequent))
    sizes_of_grams = range(1, LONGEST_GRAM + 1)
    grams = words.select("lang", F.col("term").alias("text"), "n").mapInArrow(
        lambda batches: _count(batches, lambda word: _grams(word, sizes_of_grams)), schema
    )
    prior = np.log([sizes[lang] / sum(sizes.values()) for lang in languages])
    return LanguageModel(
        languages,
        prior,
        _terms(languages, kept.where(F.col("place") <= words_per_language).drop("place").collect()),
        _terms(languages, grams.groupBy("lang", "term").agg(F.sum("n").alias("n")).collect()),
    )


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``fit``.

    ``score`` is the language's probability against the other known ones, and ``fit``
    the share of the text's words that it accounts for: words that it has, or whose
    longest n-grams it all has. A text that is null or has no letter gets ``und``, 0
    and 0. Equally likely languages are decided by name. ``keep`` names the columns
    to return (default: all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[_Scorer] = []

    def predict(texts: list[str | None]):
        if not scorers:
            scorers.append(_Scorer(shared.value))
        return list(zip(*map(scorers[0], texts))) or [[], [], []]

    return append_columns(docs, ["text"], _PREDICTION, predict, keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that saw two thirds of them.

    ``held_out`` marks the documents that took no part in the training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = train(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=["doc_id", "held_out"])


def _count(batches, terms_of):
    """How often each language has each term of its texts; a text counts ``n`` times if it has that column."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        times = batch.column("n").to_pylist() if "n" in batch.schema.names else [1] * batch.num_rows
        for lang, text, n in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), times):
            known = counts.setdefault(lang, Counter())
            for term in terms_of(text):
                known[term] += n
        rows = [(lang, term, n) for lang, terms in counts.items() for term, n in terms.items()]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
            names=["lang", "term", "n"],
        )


def _grams(word: str, sizes) -> list[str]:
    """Character n-grams of a word between its boundary marks."""
    marked = f"<{word}>"
    return [marked[i : i + size] for size in sizes for i in range(len(marked) - size + 1)]


def _terms(languages: list[str], counted: list[tuple[str, str, int]]) -> Terms:
    """The table of some ``(language, term, count)``; a term counts a tenth in languages without it."""
    column = {lang: i for i, lang in enumerate(languages)}
    rows: dict[str, int] = {}
    places = np.array([(rows.setdefault(term, len(rows)), column[lang], n) for lang, term, n in counted], np.int64).reshape(-1, 3)
    row, own, n = places[np.argsort(places[:, 0], kind="stable")].T
    totals = np.bincount(own, weights=n, minlength=len(languages)) + 0.1 * len(rows)
    least = np.log(0.1 / np.maximum(totals, 1)).astype(np.float32)
    first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))]).astype(np.int32)
    return Terms(rows, first, own.astype(np.int16), np.log((n + 0.1) / 0.1).astype(np.float32), least)


class _Scorer:
    """Scores texts with a model; remembers the scores of recent words, and which languages account for them."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.room = REMEMBERED // max(1, len(model.languages))
        self.scores = np.zeros((self.room, len(model.languages)), np.float32)
        self.fits = np.zeros((self.room, len(model.languages)), bool)
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(char.isalpha() for word in words for char in word):
            return UNDETERMINED, 0.0, 0.0
        total, fits = self.model.prior.copy(), 0
        for start in range(0, len(words), self.room // 4):
            rows = self._rows(words[start : start + self.room // 4])
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
            fits = fits + self.fits[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum()), float(fits[best] / len(words))

    def _rows(self, words: list[str]) -> list[int]:
        if len(self.known) + len(words) > self.room:
            self.known.clear()
        start = len(self.known)
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        self.known.update(zip(new, range(start, start + len(new))))
        if new:
            self.scores[start : start + len(new)], self.fits[start : start + len(new)] = self._scored(new)
        return [self.known[word] for word in words]

    def _scored(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of new words, and which languages account for them.

        A known word has its own scores, any other the mean of its longest known
        n-grams. If none is known, the word tells nothing.
        """
        known, grams = self.model.words, self.model.grams.rows
        found, sizes, whole = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            size = min(LONGEST_GRAM, len(word) + 2)
            longest = _grams(word, [size])
            own = [grams[gram] for gram in longest if gram in grams]
            whole[i] = len(longest)
            while not own and size > 1:
                size -= 1
                own = [grams[gram] for gram in _grams(word, [size]) if gram in grams]
                whole[i] = -1
            found += own
            sizes[i] = len(own)
        gains, having = self.model.grams.added(found, np.repeat(np.arange(len(words)), sizes), len(words))
        scores = np.where(sizes[:, None] > 0, self.model.grams.least + gains / np.maximum(sizes, 1)[:, None], 0)
        fits = having == whole[:, None]

        own = [i for i, word in enumerate(words) if word in known.rows]
        gains, having = known.added([known.rows[words[i]] for i in own], np.arange(len(own)), len(own))
        scores[own] = known.least + gains
        fits[own] |= having > 0
        return scores, fits
