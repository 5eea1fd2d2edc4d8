"""Columns as Python objects."""

from __future__ import annotations

import pyarrow as pa
import pytest

from meterline.llm.columns import python_values


@pytest.mark.parametrize("kind", [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.string())])
@pytest.mark.parametrize("rows", [[], [None], [[1, 2], None, [], [3], [4, 5, 6]], [[1, None], [2], None]])
def test_lists_keep_their_values(kind, rows):
    if kind.value_type == pa.string():
        rows = [row and [n and str(n) for n in row] for row in rows]
    column = pa.array(rows, kind)
    assert python_values(column) == rows
    assert python_values(column.slice(1, 3)) == rows[1:4]
    assert all(type(n) is not float for row in python_values(column) for n in row or [])
