"""Compute new columns from texts in Arrow batches, next to the columns that stay."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Rows that are Python objects at one time; a batch of very long texts stays small this way.
SLICE_ROWS = 256


def python_values(column: pa.Array) -> list:
    """A column's values as Python objects. Lists of whole numbers are converted in bulk, not number by number."""
    kind = column.type
    if not (pa.types.is_list(kind) and pa.types.is_integer(kind.value_type)) or column.values.null_count:
        return column.to_pylist()
    numbers, edges = column.values.to_numpy(), column.offsets.to_pylist()
    known = column.is_valid().to_pylist()
    return [numbers[start:end].tolist() if some else None for start, end, some in zip(edges, edges[1:], known)]


def append_columns(
    df: DataFrame,
    inputs: Sequence[str],
    fields: Sequence[StructField],
    compute: Callable[..., Sequence[list]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` (default: every column) plus ``fields``, computed from the columns ``inputs``.

    ``compute`` takes a list of values per input and returns a list of values per
    field. A kept column that has the name of a new field is replaced by it.
    """
    new = {field.name for field in fields}
    kept = [name for name in (df.columns if keep is None else keep) if name not in new]
    read = [*kept, *(name for name in dict.fromkeys(inputs) if name not in kept)]
    schema = StructType([*(df.schema[name] for name in kept), *fields])
    types = [to_arrow_type(field.dataType) for field in fields]
    names = schema.names
    positions = [read.index(name) for name in inputs]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                made = compute(*(python_values(rows.column(p)) for p in positions))
                arrays = [pa.array(values, kind) for values, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *arrays], names=names)

    return df.select(*(df[name] for name in read)).mapInArrow(run, schema)
