"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

A piece of text runs through a finite-state transducer, one byte at a time. A
sequence of tokens is the BPE encoding of its bytes exactly if every two
neighbours are, so the machine only has to know which tokens could still end
later and what each of them follows. It emits a token as soon as all these
possibilities share it, at most the length of a longest token behind its input,
so a piece takes time in proportion to its length. States do not depend on the
last token emitted: where that matters, a move exists in two forms, and the
merges of the two tokens decide. States and moves are worked out when a text
first needs them, and kept.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from meterline.llm.columns import append_columns
from meterline.sources.tables import read_table

#: Where the vocabulary's pieces begin and end; merges never cross these borders.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: States, moves and neighbours of the transducer, and encoded pieces, that a worker keeps at one time.
KEPT_MOVES = 300_000
KEPT_PIECES = 700_000
#: Ids that are decoded in one step.
_DECODED_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Bytes and rank of each token, from a file with a line per token: its bytes in base64, its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """The merges of a vocabulary as a lazily built machine over bytes.

    A state is a tuple of possibilities. Each has the tokens that would follow
    the last one emitted, and the trie node of the token begun after them. The
    last possibility, at the root, is the encoding if the piece ended here.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.spelled = {rank: token for token, rank in ranks.items()}
        # A trie of the tokens that merges can make: node 0 is the root.
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        self.inner = {0}
        for token, rank in ranks.items():
            if self._merged(token) == [rank]:
                self._add(token, rank)
        self._restart()

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.moves) + len(self.neighbours) > KEPT_MOVES:
            self._restart()
        ids: list[int] = []
        state, last = 0, -1
        moves, neighbours = self.moves, self.neighbours
        for byte in piece:
            token, after, certain = moves.get(state << 8 | byte) or self._move(state, byte)
            if token >= 0 and last >= 0:
                apart = neighbours.get((last, token))
                if apart is None:
                    apart = neighbours[last, token] = self._stay_apart(last, token)
                if not apart:
                    _, after, certain = moves.get(~(state << 8 | byte)) or self._move(state, byte, False)
            state = after
            if certain:
                ids += certain
                last = certain[-1]
        return [*ids, *self.states[state][-1][0]]

    def _restart(self) -> None:
        """Forget everything but the first state."""
        self.states: list[tuple] = [(((), 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int, tuple[int, ...]]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _add(self, token: bytes, rank: int) -> None:
        node = 0
        for byte in token:
            self.inner.add(node)
            after = self.children.setdefault(node << 8 | byte, len(self.token_at))
            if after == len(self.token_at):
                self.token_at.append(-1)
            node = after
        self.token_at[node] = rank

    def _move(self, state: int, byte: int, allowed: bool = True) -> tuple[int, int, tuple[int, ...]]:
        """Read a byte: a token to test, the next state, and the tokens that are now certain.

        The byte may complete a token right after the last one emitted. If those
        two cannot stand beside each other, the move that is not ``allowed`` holds.
        """
        going, ended, tested = [], None, -1
        for tokens, node in self.states[state]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                going.append((tokens, node))
            token = self.token_at[node]
            if token >= 0 and not tokens:
                tested = token
            if token >= 0 and ended is None and (self._stay_apart(tokens[-1], token) if tokens else allowed):
                ended = (*tokens, token)
        going.append((ended, 0))
        certain = os.path.commonprefix([tokens for tokens, _ in going if tokens is not None])
        after = tuple((tokens and tokens[len(certain) :], node) for tokens, node in going)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        number_of_move = state << 8 | byte
        made = self.moves[number_of_move if allowed else ~number_of_move] = tested, number, tuple(certain)
        return made

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two tokens beside each other as they are."""
        return self._merged(self.spelled[left] + self.spelled[right]) == [left, right]

    def _merged(self, data: bytes) -> list[int]:
        """Apply merges to a few bytes, the lowest rank first and the leftmost of equals."""
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks) + 1
        while len(parts) > 1:
            ranks = [self.ranks.get(left + right, none) for left, right in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == none:
                break
            place = ranks.index(rank)
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return [self.ranks[part] for part in parts]


class Encoder(dict):
    """Ids of pieces, as 32-bit numbers, from the transducer when first asked for."""

    def __init__(self, path: str):
        self.transducer = Transducer(read_ranks(path))
        self.split = regex.compile(PIECES).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.transducer.encode(piece.encode())).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null counts as empty."""
        if len(self) > KEPT_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text or ""))), np.int32)


class Decoder(dict):
    """Bytes of token ids; ids that the vocabulary lacks give the replacement character."""

    def __init__(self, path: str):
        super().__init__((rank, token) for token, rank in read_ranks(path).items())
        self.size = len(self)

    def __missing__(self, token: int) -> bytes:
        return "\ufffd".encode()

    def decode(self, ids) -> str:
        """The text of a sequence of ids, read as a stream.

        A character may be split over tokens; bytes that are not UTF-8 give the
        replacement character.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        steps = (ids[start : start + _DECODED_AT_ONCE] for start in range(0, len(ids), _DECODED_AT_ONCE))
        return "".join([*(reader.decode(b"".join(map(self.__getitem__, step))) for step in steps), reader.decode(b"", True)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a rank file, made once in each Python process."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The decoder of a rank file, made once in each Python process."""
    return Decoder(path)


def encode(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``token_ids`` of each text; null and empty texts have none.

    ``vocabulary`` is the path of a rank file that every machine has; ``keep``
    names the columns to return.
    """
    fields = [StructField("token_ids", ArrayType(IntegerType()))]
    return append_columns(docs, ["text"], fields, lambda texts: [list(map(encoder(vocabulary).encode, texts))], keep)


def decode(encoded: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``token_ids``; null ids give an empty text."""
    fields = [StructField("decoded", StringType())]
    return append_columns(
        encoded, ["token_ids"], fields, lambda rows: [[decoder(vocabulary).decode(ids or []) for ids in rows]], keep
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded text."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encode(docs, vocabulary, keep=["doc_id"]), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
