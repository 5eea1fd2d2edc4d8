"""Repeated rows of landing files, on made-up trips."""

from __future__ import annotations

import pytest

from meterline.plans.quality import feed_repeats

SCHEMA = "source_file string, zone int, other_zone int, distance double, base string"


def exchanged_bytes(plan) -> list[int]:
    """Estimated bytes of a row in each shuffle of a physical plan."""
    own = [plan.schema().defaultSize()] if plan.nodeName() == "Exchange" else []
    children = plan.children()
    return own + [size for i in range(children.size()) for size in exchanged_bytes(children.apply(i))]


@pytest.mark.parametrize("second_file", ["trips_2024-01_b.csv", "trips_2024-02.csv"])
def test_rows_repeat_only_if_every_value_is_equal(spark, second_file):
    nan = float("nan")
    first = [(None, 5, 1.0, "A"), (5, None, 1.0, "A"), (5, 5, 0.0, ""), (5, 5, -0.0, ""), (5, 5, None, ""), (5, 5, 0.0, None), (1, 1, nan, "a"), (1, 1, nan, "a")]
    second = [(None, 5, 1.0, "A"), (None, 5, 1.0, "A"), (5, 5, 0.0, " "), (None, None, None, None), (1, 1, nan, "a")]
    undated = [(5, 5, 0.0, "")]
    files = {"trips_2024-01_a.csv": first, second_file: second, "trips.csv": undated, None: undated}
    df = spark.createDataFrame([(name, *row) for name, rows in files.items() for row in rows], SCHEMA)
    found = {row["source_file"]: tuple(row)[2:] for row in feed_repeats(df, "Made up").collect()}
    across = 2 if second_file.startswith("trips_2024-01") else 0
    assert found == {"trips_2024-01_a.csv": (8, 6, 2, across), second_file: (5, 4, 1, across), "trips.csv": (1, 1, 0, 1), None: (1, 1, 0, 1)}
    assert feed_repeats(df.limit(0), "Made up").count() == 0


def test_counting_repeats_does_not_shuffle_whole_rows(spark):
    names = [f"c{i}" for i in range(20)]
    rows = [(file, *range(20)) for file in ("trips_2024-01_a.csv", "trips_2024-01_b.csv")]
    df = spark.createDataFrame(rows, ["source_file", *names])
    plan = feed_repeats(df, "Made up")._jdf.queryExecution().executedPlan().initialPlan()
    assert max(exchanged_bytes(plan)) < df._jdf.schema().defaultSize() / 2
