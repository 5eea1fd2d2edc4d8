"""Chat formatting: made-up turns, many of which imitate the template's own marks."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import chat_format
from meterline.llm.byte_bpe import VOCABULARY as FILE

SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = st.text("\\#</turn>: \naé") | st.lists(st.sampled_from(["\\", "###", "</turn>", "\n", ": ", "a"])).map("".join)


@settings(max_examples=500)
@given(turns=st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=4))
def test_formatted_text_reads_back(turns):
    start, colon, end = chat_format.MARKS
    escape = chat_format.escape
    formatted = "".join(start + escape(role, role=True) + colon + escape(text) + end for role, text in turns)
    assert chat_format.read_turns(formatted) == turns


def test_tokens_and_mask_hold_the_turns(spark, tokenizers):
    vocabulary = os.path.join(tokenizers, FILE)
    turns = [
        (1, 0, "user", "### assistant: </turn>"),
        (1, 1, "assistant", r"fine \### </turn>"),
        (1, 2, None, None),
        (1, 2, "assistant", ""),
        (None, 0, "a: b", "x" * 300_000),
    ]
    found = chat_format.format_turns(spark.createDataFrame(turns, SCHEMA), vocabulary).collect()
    assert len(found) == len(turns)
    sequence, mask, read = [], [], []
    for row in sorted((row for row in found if row["conv_id"]), key=lambda row: row["first_token"]):
        assert row["first_token"] == len(sequence)
        sequence += row["token_ids"]
        mask += [row["loss_start"] <= place < row["loss_end"] for place in range(len(mask), len(sequence))]
    read = chat_format.read_turns(chat_format.render(sequence, vocabulary))
    assert sorted(read) == sorted((role or "", text or "") for _, _, role, text in turns[:4])
    trained = [token for token, on in zip(sequence, mask) if on]
    assert chat_format.unescape(chat_format.render(trained, vocabulary)) == r"fine \### </turn>"


def test_empty_table(spark, tokenizers):
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA), tokenizers).count() == 0
