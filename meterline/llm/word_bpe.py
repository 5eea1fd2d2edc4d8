"""Encode texts with a word-level BPE vocabulary through tables of distinct words.

For vocabularies whose tokens never span white space. Spark splits the texts into
words. The distinct words of a block of texts form a table that is encoded once,
and every word takes its ids from its position in that table. Decoding joins each
id with the table of pieces, which the vocabulary bounds. Both joins go by
position, so texts are never shuffled and memory does not grow with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from meterline.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: White space, and the border before punctuation that ends a word: no token crosses either.
BORDERS = r"[ \t\n\r]+|(?<=[A-Za-z])(?=[!-/:;=?@^_~]+(?:[ \t\n\r]|\z))"
#: Words, or ids, that share a table; a text with more of them has a table of its own.
BLOCK_VALUES = 200_000
#: Encoded words that a worker keeps from earlier tables.
KEPT_WORDS = 500_000
#: Words that the tokenizer is given at one time.
ENCODED_AT_ONCE = 10_000


class Vocabulary:
    """A tokenizer file, the pieces of its ids, and the words encoded lately."""

    def __init__(self, path: str, special_tokens: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special_tokens
        ids = range(max(self.tokenizer.get_vocab().values()) + 1)
        self.pieces = pa.array(map(self.tokenizer.id_to_token, ids), pa.string())
        self.known: dict[str, bytes] = {}

    def table(self, words: list[str]) -> pa.ListArray:
        """The ids of distinct words, in their order."""
        # Only words of plain letters are the same in lower case, whatever the tokenizer does to others.
        words = [word.lower() if word.isascii() and word.isalpha() else word for word in words]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list({word for word in words if word not in self.known})
        for start in range(0, len(new), ENCODED_AT_ONCE):
            some = new[start : start + ENCODED_AT_ONCE]
            made = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((word, np.array(encoded.ids, np.int32).tobytes()) for word, encoded in zip(some, made))
        ids = [self.known[word] for word in words]
        ends = _ends(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """The ids of texts that are lists of words."""
        flat = words.flatten().dictionary_encode()
        ids = self.table(flat.dictionary.to_pylist()).take(flat.indices)
        return pa.ListArray.from_arrays(_ends(_lengths(ids))[_ends(_lengths(words))], ids.flatten())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The pieces of each list of ids, with a space between them; unknown ids have none."""
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.pieces)))
        pieces = self.pieces.take(pc.if_else(known, flat, None))
        before = _ends(pieces.is_valid().to_numpy(zero_copy_only=False))
        return pc.binary_join(pa.ListArray.from_arrays(before[_ends(_lengths(ids))], pieces.drop_null()), " ")


def _lengths(lists: pa.ListArray) -> np.ndarray:
    """The number of values of each list; a null list has none."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def _ends(lengths: np.ndarray) -> np.ndarray:
    """Where each of some parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


@lru_cache(maxsize=2)
def vocabulary_of(path: str, special_tokens: bool = True) -> Vocabulary:
    """A vocabulary, read once in each Python process."""
    return Vocabulary(path, special_tokens)


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose lists together hold at most ``BLOCK_VALUES`` values, but at least one row."""
    ends, start = _ends(_lengths(batch.column(column))), 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_VALUES, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _replace_lists(df: DataFrame, lists: Column, name: str, kind: DataType, keep: list[str] | None, convert) -> DataFrame:
    """The columns ``keep`` of ``df`` and ``name``, which ``convert`` makes from blocks of the array column ``lists``."""
    kept = [column for column in (df.columns if keep is None else keep) if column != name]
    schema = StructType([*(df.schema[column] for column in kept), StructField(name, kind)])
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for rows in _blocks(batch, len(kept)):
                made = convert(rows.column(len(kept))).cast(arrow_schema.types[-1])
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], made], names=arrow_schema.names)

    return df.select(*(df[column] for column in kept), lists.alias(name)).mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: str, keep: list[str] | None = None, special_tokens: bool = True) -> DataFrame:
    """``docs`` with the ``token_ids`` of each ``text``; null and empty texts have none.

    ``vocabulary`` is the path of a tokenizer file that every machine has, and
    ``keep`` names the columns to return; a column called ``token_ids`` is replaced.
    The names of special tokens in a text become those tokens, as the tokenizer file
    has it; without ``special_tokens`` they are ordinary text.
    """
    words = F.split(F.coalesce(docs["text"], F.lit("")), BORDERS)
    return _replace_lists(
        docs,
        words,
        "token_ids",
        ArrayType(IntegerType()),
        keep,
        lambda lists: vocabulary_of(vocabulary, special_tokens).encode(lists),
    )


def decode(encoded: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``token_ids``: their pieces, with a space between them.

    Null lists give an empty text; null ids and ids that the vocabulary lacks are left out.
    """
    return _replace_lists(
        encoded, encoded["token_ids"], "decoded", StringType(), keep, lambda lists: vocabulary_of(vocabulary).decode(lists)
    )


def document_word_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded text."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, vocabulary, keep=["doc_id"])
    return decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
