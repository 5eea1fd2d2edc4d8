"""Periodic runs against a search of every period, and the texts they collapse to."""

from __future__ import annotations

import hashlib
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import periodic_runs


def runs_of_every_period(words, least=6, repeats=4):
    found = {}
    for period in range(1, len(words)):
        place = period
        while place < len(words):
            first = place
            while place < len(words) and words[place] == words[place - period]:
                place += 1
            length = place - first + period
            if place > first and length >= max(least, repeats * period):
                found.setdefault((first - period, length), period)  # the smallest period comes first
            place += 1
    return sorted((start, length, period) for (start, length), period in found.items())


words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=90)
repeated = st.lists(st.tuples(words.map(lambda w: w[:9]), st.integers(1, 9)), max_size=6).map(
    lambda parts: [word for part, times in parts for word in part * times]
)


@settings(max_examples=1500, deadline=None)
@given(words=words | repeated, repeats=st.sampled_from([2, 3, 4]))
def test_runs_equal_those_of_a_full_search(words, repeats):
    assert periodic_runs.find_runs(words, 6, repeats) == runs_of_every_period(words, 6, repeats)


def test_long_texts_of_few_words_take_little_time(rng):
    assert periodic_runs.find_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    block = rng.choices([b"a", b"b"], k=20_000)
    found = periodic_runs.find_runs(block * 5)
    assert (0, 100_000, 20_000) in found


def test_whole_texts_and_odd_rows(spark):
    # Made-up texts.
    texts = ["x " + "buy now " * 5 + "end", None, "", " \n ", "no repeat", "é " * 6, "é " * 6, "a b a b a b"]
    docs = spark.createDataFrame([(i, text, "old", 1) for i, text in enumerate(texts)], "doc_id long, text string, runs string, length int")
    rows = {row["doc_id"]: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(run) for run in rows[0]["runs"]] == [(1, 10, 2)]
    assert [rows[i]["collapsed"] for i in range(8)] == ["x buy now end", "", "", "", "no repeat", "é", "é", "a b a b a b"]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_summary(spark, rng):
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(300)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.run_summary(docs).collect():
        words = (texts[row["doc_id"]] or "").split()
        runs = runs_of_every_period(words)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(row)[1:] == (
            len(runs),
            *best,
            1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(collapsed.encode()).hexdigest(),
        )
