"""The sliced index against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import sliced_search

SCHEMA = "vec_id long, numbers array<long>"


@pytest.mark.parametrize("spread, block_rows", [(2, 100), (128, 100), (128, 32_768), (10**6, 64)])
def test_best_rows_equal_a_full_sort(spark, monkeypatch, spread, block_rows):
    monkeypatch.setattr(sliced_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(sliced_search, "QUERY_ROWS", 7)
    random = np.random.default_rng(spread)
    numbers = random.integers(-spread, spread + 1, (330, 12))
    numbers[:20] = numbers[20:40]
    ids = random.permutation(1000)[:330]
    table = spark.createDataFrame([(int(i), row.tolist()) for i, row in zip(ids, numbers)], SCHEMA)
    found = sliced_search.top_k(table.where("vec_id % 9 = 0"), table).collect()
    expected = []
    for i, query in zip(ids, numbers):
        if i % 9 == 0:
            scores = numbers @ query
            best = [row for row in np.lexsort((ids, -scores)) if ids[row] != i][:5]
            expected += [(i, rank, ids[row], scores[row]) for rank, row in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1, 2]), (0, [5, 5]), (1, None), (None, [9, 9]), (2, [3]), (3, [0, 0]), (4, [1, 1]), (4, [1, 1])]
    queries = spark.createDataFrame([(0, [1, 2]), (2, [3]), (None, [1, 1]), (5, None)], SCHEMA)
    found = sliced_search.top_k(queries, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 4, 3), (0, 2, 4, 3), (0, 3, 3, 0)]
    assert sliced_search.top_k(queries.limit(0), queries.limit(0)).count() == 0


def test_components_are_rounded_down(spark):
    nan = float("nan")
    rows = [([0.5, -0.001, 1.0],), ([nan, 1.0],), ([None, 1.0],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>").select(sliced_search.quantised(F.col("v")).alias("q"))
    assert [row["q"] for row in table.collect()] == [[128, -1, 256], None, None, None]
