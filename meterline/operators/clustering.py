"""Lay out rows so that filters on any of several columns read few of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interleaved(numbers: list[Column], bits: int = 10) -> Column:
    """The lowest ``bits`` bits of whole numbers, taken in turns: rows that are near in all of them get near values.

    Null counts as 0. A sort by this value keeps the range of every number small
    within a run of rows, while a sort by the numbers themselves does so for the first only.
    """
    if bits * len(numbers) > 63:
        raise ValueError(f"{len(numbers)} numbers of {bits} bits do not fit into 63 bits")
    turns = (
        F.shiftleft(F.shiftright(F.coalesce(number, F.lit(0)).cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(numbers) + i)
        for i, number in enumerate(numbers)
        for bit in range(bits)
    )
    return reduce(lambda a, b: a.bitwiseOR(b), turns)


def clustered(df: DataFrame, numbers: list[Column], bits: int = 10, files: int | None = None) -> DataFrame:
    """``df`` dealt and sorted by the interleaved bits of ``numbers``, ready to be written.

    Rows of one value may be many: the rest of the order is that of a hash of the
    row, so they too spread over partitions. ``files`` sets how many there are.
    """
    order = [F.col("_place"), F.col("_spread")]
    placed = df.withColumns({"_place": interleaved(numbers, bits), "_spread": F.xxhash64(*df.columns)})
    dealt = placed.repartitionByRange(*order) if files is None else placed.repartitionByRange(files, *order)
    return dealt.sortWithinPartitions(*order).drop("_place", "_spread")
