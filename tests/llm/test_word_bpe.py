"""Word-level BPE against the tokenizers library, on whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm import word_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
#: Made up: contractions, letters that change when lower-cased or joined, odd spaces, names of special tokens.
ODD = ["The", "fox's", "don't.", "İ.", "İ", "J̌,", "Σας,", "é", "é.", "́a", " b", " ", "12,5.", "<|endoftext|>",
       "x<|startoftext|>.", "'s", ".,", "a.b", "Ǆ", "你好,", "...", " ", "\n", "\t", "\r\n", "", "word,", "word."]


@pytest.fixture(scope="module")
def other():
    return Tokenizer.from_file(PATH)


def encoded_and_decoded(spark, texts):
    docs = spark.createDataFrame([(i, text, "old", "x") for i, text in enumerate(texts)], "doc_id long, text string, token_ids string, decoded string")
    rows = word_bpe.decode(word_bpe.encode(docs, PATH), PATH).select("doc_id", "token_ids", "decoded").collect()
    return [(row["token_ids"], row["decoded"]) for row in sorted(rows)]


def expected(other, texts):
    ids = [other.encode(text or "", add_special_tokens=False).ids for text in texts]
    return [(i, other.decode(i, skip_special_tokens=False)) for i in ids]


def test_odd_texts(spark, other, rng, monkeypatch):
    texts = ["".join(rng.choices([*ODD, " "], weights=[1] * len(ODD) + [15], k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " ", "word " * 50_000, "a" * 20_000]
    assert encoded_and_decoded(spark, texts) == expected(other, texts)


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.text(max_size=60), min_size=1, max_size=200))
def test_any_text(spark, other, texts):
    assert encoded_and_decoded(spark, texts) == expected(other, texts)


def test_names_of_special_tokens_as_ordinary_text(spark, other):
    docs = spark.createDataFrame([("<|endoftext|> a",)], "text string")
    other_ids = Tokenizer.from_file(PATH)
    other_ids.encode_special_tokens = True
    found = word_bpe.encode(docs, PATH, special_tokens=False).first()["token_ids"]
    assert found == other_ids.encode("<|endoftext|> a", add_special_tokens=False).ids != other.encode("<|endoftext|> a", add_special_tokens=False).ids


def test_small_tables_and_forgotten_words(other, monkeypatch, rng):
    monkeypatch.setattr(word_bpe, "BLOCK_VALUES", 7)
    monkeypatch.setattr(word_bpe, "KEPT_WORDS", 5)
    known = word_bpe.Vocabulary(PATH, True)
    texts = [rng.choices(["a", "fox's", "jumps", "12", "..."], k=rng.randrange(12)) for _ in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.list_(pa.string()))], names=["words"])
    found = [ids for rows in word_bpe._blocks(batch, 0) for ids in known.encode(rows.column(0)).to_pylist()]
    assert found == [other.encode(" ".join(words), add_special_tokens=False).ids for words in texts]


def test_unknown_and_null_ids(spark, other):
    rows = [([0, None, -1, 10**6, 5],), (None,), ([],)]
    found = word_bpe.decode(spark.createDataFrame(rows, "token_ids array<int>"), PATH).collect()
    assert [row["decoded"] for row in found] == [other.decode([0, 5], skip_special_tokens=False), "", ""]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert word_bpe.decode(word_bpe.encode(docs, PATH), PATH).columns == ["text", "token_ids", "decoded"]
    assert word_bpe.decode(word_bpe.encode(docs, PATH), PATH).count() == 0
