r"""Turn conversations into token sequences with a loss mask.

A turn reads ``### role: text</turn>`` and a line break. The marks are reserved
ids, put between the separately encoded role and text, so no text can produce
them. Where the text of a sequence is needed, its own ``###``, ``</turn>`` and
backslashes carry a backslash, which can be taken off again without loss. The
loss mask covers the texts of the assistant; it follows from running sums over
the lengths of the parts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField

from meterline.llm.byte_bpe import VOCABULARY, decoder, encoder
from meterline.llm.columns import append_columns

TRAINED_ROLE = "assistant"
#: What the reserved ids stand for, in the order of their ids after the vocabulary's last.
MARKS = ("### ", ": ", "</turn>\n")

_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*+): ((?:\\.|(?!</turn>)[^\\])*+)</turn>\n", re.DOTALL)
_DIGESTS = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""


def escape(text: str, role: bool = False) -> str:
    """Put a backslash before everything that could be read as a mark."""
    return (_ROLE_CONTROL if role else _CONTROL).sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """A row per turn: ``conv_id``, ``turn``, ``token_ids``, ``first_token``, ``loss_start``, ``loss_end``.

    The sequence of a conversation is the ``token_ids`` of its rows in the order
    of ``first_token``, the position of a turn's first token in it. Positions
    from ``loss_start`` up to ``loss_end`` are trained on; the two are equal in
    turns of other roles. Turns are ordered by ``turn``, missing numbers first;
    turns of the same number are all kept, in an order set by their content.
    Null roles and texts count as empty, and rows without a ``conv_id`` form one
    conversation. A long conversation stays spread over many rows.

    ``vocabulary`` is the path of a rank file that every machine has.
    """

    def assemble(roles, texts):
        return list(zip(*(_assemble(role or "", text or "", vocabulary) for role, text in zip(roles, texts))))

    fields = [
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("text_start", IntegerType()),
        StructField("text_end", IntegerType()),
    ]
    turns = conversations.select("conv_id", "turn", "role", "text")
    encoded = append_columns(turns, ["role", "text"], fields, assemble, ["conv_id", "turn"])
    before = Window.partitionBy("conv_id").orderBy("turn", "token_ids").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum(F.size("token_ids")).over(before), F.lit(0))
    return encoded.withColumn("first_token", first).select(
        "conv_id",
        "turn",
        "token_ids",
        "first_token",
        (F.col("first_token") + F.col("text_start")).alias("loss_start"),
        (F.col("first_token") + F.col("text_end")).alias("loss_end"),
    )


def render(token_ids, vocabulary: str) -> str:
    """The text of a sequence of ids, reserved ids included."""
    known = decoder(vocabulary)
    marks = {known.size + i: mark for i, mark in enumerate(MARKS)}
    parts, start = [], 0
    for place, token in enumerate(token_ids):
        if token in marks:
            parts += [known.decode(token_ids[start:place]), marks[token]]
            start = place + 1
    return "".join([*parts, known.decode(token_ids[start:])])


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations, and describe each as read back from its tokens and loss mask.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` the text under the mask. A conversation is
    hashed in order, a turn at a time.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    turns = format_turns(conversations, vocabulary).repartition("conv_id")
    ordered = turns.sortWithinPartitions("conv_id", "first_token")
    return ordered.mapInArrow(lambda batches: _digest(batches, vocabulary), _DIGESTS)


def _assemble(role: str, text: str, vocabulary: str) -> tuple[list[int], int, int]:
    """Ids of a turn, and where the trained text begins and ends in them."""
    known = encoder(vocabulary)
    start, colon, end = (len(known.transducer.ranks) + i for i in range(len(MARKS)))
    parts = [[start], known.encode(escape(role, role=True)).tolist(), [colon], known.encode(escape(text)).tolist(), [end]]
    ends = list(accumulate(map(len, parts)))
    return sum(parts, []), ends[2], ends[3] if role == TRAINED_ROLE else ends[2]


class _Digest:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, token_ids: list[int], loss_start: int, loss_end: int, vocabulary: str) -> None:
        formatted = render(token_ids, vocabulary)
        self.formatted_chars += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        trained = unescape(render(token_ids[loss_start:loss_end], vocabulary))
        self.loss_chars += len(trained)
        self.loss.update(trained.encode())

    def row(self) -> tuple:
        return (
            self.conv_id,
            self.turns,
            self.all.hexdigest(),
            self.loss_chars,
            self.loss.hexdigest(),
            self.formatted_chars,
        )


def _digest(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "token_ids", "first_token", "loss_start", "loss_end")
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = [column.split()[0] for column in _DIGESTS.split(",")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(zip(*rows), kinds)], names=columns)

    current = None
    for batch in batches:
        done = []
        for conv_id, token_ids, first, start, end in zip(*(batch.column(name).to_pylist() for name in names)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = _Digest(conv_id)
            current.add(token_ids, start - first, end - first, vocabulary)
        if done:
            yield table(done)
    if current:
        yield table([current.row()])
