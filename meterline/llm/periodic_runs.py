"""Find stretches of text that repeat the same words over and over, and collapse them.

Words are read once, in order. Each earlier occurrence of a word gives a lag, a
diagonal on which the text matches itself; diagonals stay active while the words
keep matching, and those that end after enough repeats are runs. A run of period
p matches at more than p places in a row, so it holds a place that a power of two
from p/2 to p divides: new diagonals begin only there and look back to where they
started. That keeps the diagonals few, also for words that a text is full of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from meterline.llm.columns import append_columns

#: A run has at least this many words, and its period at least this many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4

Run = tuple[int, int, int]


def find_runs(words: list[bytes], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[Run]:
    """``(start, length, period)`` of each run, by start and period.

    A run cannot be extended, its period is the smallest it has, and it holds it at
    least ``least_repeats`` (2 or more) times.
    """
    found: list[Run] = []
    last: dict[bytes, int] = {}
    previous: list[int] = []  # the occurrence before, of the same word
    active: dict[int, int] = {}  # lag: first place that matches the one a lag earlier

    def end(place: int, lags: list[int]) -> None:
        for lag in lags:
            start = active.pop(lag) - lag
            if place - start >= max(least_words, least_repeats * lag):
                found.append((start, place - start, lag))

    for place, word in enumerate(words):
        earlier = last.get(word, -1)
        last[word] = place
        previous.append(earlier)
        if active:
            end(place, [lag for lag in active if words[place - lag] != word])
        nearest = max(-1, place - 2 * (place & -place))
        settled = list(active.items()) if earlier > nearest else []
        while earlier > nearest:
            lag = place - earlier
            # Inside a run, multiples of its period match as long as the period does: they are no runs of their own.
            if not any(lag % shorter == 0 and first - shorter <= earlier for shorter, first in settled):
                first = place
                while first > lag and words[first - 1] == words[first - 1 - lag]:
                    first -= 1
                active[lag] = first
            earlier = previous[earlier]
    end(len(words), list(active))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run repeats: of each run, only its first period stays."""
    kept = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept) if keep]


def periodic_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``runs`` of each ``text``, its ``n_words`` and its ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0. Null, empty and
    blank texts have no runs and collapse to an empty text. ``keep`` names the
    columns to return; columns with the names of new ones are replaced.
    """
    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    fields = [StructField("n_words", LongType()), StructField("runs", ArrayType(run)), StructField("collapsed", StringType())]

    def compute(texts):
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words)
            rows.append((len(words), runs, b" ".join(collapse(words, runs)).decode()))
        return list(zip(*rows)) if rows else [[], [], []]

    return append_columns(docs, ["text"], fields, compute, keep)


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, compared exactly; of equals the first."""
    return F.reduce(
        runs,
        runs[0],
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs(docs, keep=["doc_id"]).withColumn("best", F.when(F.size("runs") > 0, strongest_run(F.col("runs"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
