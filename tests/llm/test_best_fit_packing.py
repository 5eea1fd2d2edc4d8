"""Packing: every piece has a place, no sequence overflows, and few are needed."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm import best_fit_packing


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_plans_use_every_piece_and_fit(lengths):
    counts = np.bincount(lengths, minlength=41) if lengths else np.zeros(41, np.int64)
    used = np.zeros(41, np.int64)
    for pattern, times in best_fit_packing.plan(counts):
        assert sum(pattern) <= 40
        np.add.at(used, pattern, times)
    assert (used == counts).all()


def test_exact_complements_are_found():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 50, 30, 20, 61, 13, 14, 12]] = [10, 10, 5, 5, 5, 7, 7, 7, 7]
    assert sum(times for _, times in best_fit_packing.plan(counts)) == 22


def test_places_are_gapless_and_ids_come_back(spark, rng, tokenizers):
    vocabulary = os.path.join(tokenizers, best_fit_packing.VOCABULARY)
    words = "The quick, brown fox's 12 ÉTÉ straße\tjumps\u2028over don't <|endoftext|> \u0301a".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 90))) for _ in range(200)] + [None, "", "\n \n", "a b " * 3000]
    rows = [(i, text, "old") for i, text in enumerate(texts)] + [(None, "a", "old"), (3, texts[3], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    tokenised = best_fit_packing.tokenise(docs, vocabulary, keep=["doc_id", "sequence_id"])
    found = best_fit_packing.pack(best_fit_packing.cut(tokenised, 64), 64).collect()

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(set), defaultdict(list)
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4")
        assert row["length"] == len(ids) <= 64 and row["start"] == 64 * row["piece"]
        pieces[row["doc_id"]].add((row["piece"], tuple(ids.tolist())))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text, _ in rows:
        joined = [token for _, ids in sorted(pieces[i]) for token in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert ends[-1] <= 64 and [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
    total = sum(row["length"] for row in found)
    assert len(sequences) <= 1.02 * total / 64 + 1


def test_ids_of_odd_words_equal_the_tokenizers(rng, tokenizers):
    path = os.path.join(tokenizers, best_fit_packing.VOCABULARY)
    known, tokenizer = best_fit_packing.WordEncoder(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text in ["İ.", "xİ,", *("".join(rng.choices("İIıJ̌éß'.,a ", k=9)) for _ in range(4000))]:
        assert np.frombuffer(known.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_keep_columns_of_any_name(spark):
    names = ["rank", "row", "hash", "group", "first", "_rank", "place", "count"]
    pieces = spark.createDataFrame([(5, *range(i, i + 8)) for i in range(20)], ", ".join(f"`{name}` long" for name in ["length", *names]))
    found = best_fit_packing.pack(pieces, 10)
    assert found.columns == ["length", *names, "sequence_id", "offset"]
    assert sorted(tuple(row)[:9] for row in found.collect()) == sorted(map(tuple, pieces.collect()))


def test_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit_packing.pack_texts(docs, tokenizers).count() == 0
