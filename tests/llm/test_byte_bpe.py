"""Byte-level BPE against an independent encoder, and exact round trips."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import byte_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)


@pytest.fixture(scope="module")
def other():
    with open(VOCABULARY, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("other", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(text=st.text() | st.text("abcdeinrst' \n", max_size=200) | st.text("aàâéèçñß你好", max_size=60))
def test_ids_equal_those_of_another_encoder(other, text):
    ids = byte_bpe.encoder(VOCABULARY).encode(text).tolist()
    assert ids == other.encode_ordinary(text)
    assert byte_bpe.decoder(VOCABULARY).decode(ids) == text


def test_long_pieces_and_forgotten_states(other, monkeypatch, rng):
    monkeypatch.setattr(byte_bpe, "KEPT_MOVES", 300)
    known = byte_bpe.Encoder(VOCABULARY)
    for size in (1, 10, 1000, 20_000):
        text = "".join(rng.choices("aeiounrstl", k=size))
        assert known.encode(text).tolist() == other.encode_ordinary(text)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "é你 " * 100_000, "x"), (2, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = byte_bpe.decode(byte_bpe.encode(docs, VOCABULARY), VOCABULARY).collect()
    assert [(row["doc_id"], row["decoded"]) for row in found] == [(i, text or "") for i, text, _ in rows]
    assert [len(row["token_ids"]) > 0 for row in found] == [False, False, True, False]
    assert byte_bpe.encode(docs.limit(0), VOCABULARY).count() == 0


def test_unknown_ids_and_cut_characters_decode_to_replacements():
    known = byte_bpe.decoder(VOCABULARY)
    ids = byte_bpe.encoder(VOCABULARY).encode("你").tolist()
    assert known.decode([10**6, *ids]) == "\ufffd你"
    assert len(ids) == 1 or known.decode(ids[:1]) == "\ufffd"
