"""Pack tokenised documents into as few fixed-length sequences as possible.

Which lengths share a sequence is decided on the number of pieces of each length,
a table that never has more rows than a sequence has tokens. Starting from the
longest length, its gap is filled by a single piece, a pair or a triple of
pieces that fit exactly, as often as pieces last. What has no exact complement
takes the longest pieces that still fit. Each such pattern stands for many equal
sequences. The pieces are then numbered within their length, in parallel, and
the numbers look up their sequence and their place in it.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField
from tokenizers import Tokenizer

from meterline.llm.columns import append_columns
from meterline.sources.tables import read_table
from meterline.workspace import stored

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0
#: Encoded words that a worker keeps at one time.
KEPT_WORDS = 1_000_000
#: Groups that the pieces of one length are numbered in, so that a frequent length is no single task.
NUMBERING_GROUPS = 256


class WordEncoder(dict):
    """Token ids of words, as little-endian 32-bit numbers, worked out when first asked for.

    For tokenizers that drop white space and case, and never join letters to
    other characters or what white space separates.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: str) -> bytes:
        # In lower case a letter can end in a mark, which belongs to the punctuation after it.
        if word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word != (lowered := word.lower()):
            ids = self[lowered]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text; null counts as empty."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, made once in each Python process."""
    return WordEncoder(path)


def tokenise(docs: DataFrame, vocabulary: str, end_id: int = END_ID, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``ids`` of each text and a closing ``end_id``, as little-endian 32-bit numbers.

    Null and empty texts consist of the closing id. ``vocabulary`` is the path
    of a tokenizer file that every machine has; ``keep`` names the columns to return.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(texts):
        return [[word_encoder(vocabulary).encode(text) + end for text in texts]]

    return append_columns(docs, ["text"], [StructField("ids", BinaryType())], encode, keep)


def cut(tokenised: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """A row per piece of at most ``sequence_tokens`` ids.

    ``piece`` counts a document's pieces from 0, ``start`` is the number of its
    ids before the piece, ``length`` the number in it, and ``ids`` holds them.
    """
    size = 4 * sequence_tokens
    others = [name for name in tokenised.columns if name not in ("ids", "piece", "start", "length")]
    last = F.floor((F.length("ids") - 1) / size).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("ids", i * size + 1, F.lit(size)))
    return tokenised.select(*others, F.posexplode(parts).alias("piece", "ids")).select(
        *others,
        "piece",
        (F.col("piece").cast("long") * sequence_tokens).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each belongs to and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``sequence_tokens``, and may hold any
    other columns and repeated rows. It is read twice, so it should be stored.
    """
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = Placement(counts)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    row = F.struct(*(pieces[name] for name in columns)).alias("row")  # keeps its columns apart from those added here
    hashed = pieces.select(row, pieces["length"].alias("length"), F.xxhash64(*(pieces[name] for name in columns)).alias("hash"))
    grouped = hashed.withColumn("group", F.pmod("hash", F.lit(NUMBERING_GROUPS)).cast("int"))
    sizes = grouped.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "group").orderBy("hash", "row")
    numbered = (
        grouped.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(first), ["length", "group"])  # at most a row for each length and group
        .select("row", "length", (F.col("first") + F.col("place")).alias("rank"))
    )
    fields = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    placed = append_columns(numbered, ["length", "rank"], fields, lambda size, rank: shared.value.find(size, rank), ["row"])
    return placed.select(*(F.col("row")[name].alias(name) for name in columns), "sequence_id", "offset")


class Placement:
    """Where the pieces of each length go, planned from the number of pieces per length."""

    def __init__(self, counts: np.ndarray):
        self.stride = int(counts.max(initial=0)) + 1
        used = np.zeros_like(counts)
        rows, sequences = [], 0
        for lengths, times in plan(counts):
            for length, offset in zip(lengths, [0, *accumulate(lengths)]):
                rows.append((length * self.stride + int(used[length]), sequences, offset))
                used[length] += times
            sequences += times
        self.sequences = sequences
        # Each row: the first piece it holds for, that piece's sequence, and the offset of all its pieces.
        self.firsts, self.first_sequences, self.offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def find(self, lengths: list[int], ranks: list[int]) -> tuple[list[int], list[int]]:
        """Sequences and offsets of pieces given by their length and their number within it."""
        keys = np.array(lengths, np.int64) * self.stride + np.array(ranks, np.int64)
        rows = np.searchsorted(self.firsts, keys, side="right") - 1
        return (self.first_sequences[rows] + keys - self.firsts[rows]).tolist(), self.offsets[rows].tolist()


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """``(lengths of a sequence, number of such sequences)`` that use up all pieces.

    ``counts[n]`` is the number of pieces of length ``n``; a sequence holds
    ``len(counts) - 1`` tokens.
    """
    left, full = counts.copy(), len(counts) - 1
    patterns = []
    for length in range(full, 0, -1):
        while left[length]:
            left[length] -= 1
            lengths = [length, *_fill(left, full - length)]
            left[length] += 1
            own, needed = np.unique(lengths, return_counts=True)
            times = int((left[own] // needed).min())
            left[own] -= needed * times
            patterns.append((lengths, times))
    return patterns


def _fill(left: np.ndarray, gap: int) -> list[int]:
    """Available lengths for a gap: an exact complement of up to three pieces, or else the best fit first."""
    left = left.copy()
    filled: list[int] = []
    while gap:
        exact = _complement(left, gap)
        if exact:
            return [*filled, *exact]
        fitting = np.flatnonzero(left[: gap + 1])
        if not len(fitting):
            return filled
        longest = int(fitting[-1])
        filled.append(longest)
        left[longest] -= 1
        gap -= longest
    return filled


def _complement(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to the gap, the longest possible first."""
    if left[gap]:
        return [gap]
    pair = _pair(left, gap)
    if pair:
        return pair
    for longest in np.flatnonzero(left[:gap])[::-1]:
        if 3 * longest < gap:
            return None
        left[longest] -= 1
        pair = _pair(left, gap - int(longest))
        left[longest] += 1
        if pair:
            return [int(longest), *pair]
    return None


def _pair(left: np.ndarray, total: int) -> list[int] | None:
    larger = np.arange(total - 1, (total - 1) // 2, -1)
    smaller = total - larger
    both = (left[larger] > 0) & (left[smaller] > 0) & ((larger != smaller) | (left[larger] > 1))
    place = int(both.argmax()) if both.any() else -1
    return [int(larger[place]), int(smaller[place])] if place >= 0 else None


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in the packed sequences."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs``; a checksum stands for the ids of each piece."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = cut(tokenise(docs.select("doc_id", "text"), vocabulary, keep=["doc_id"]))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(slim, "packing_pieces"))
