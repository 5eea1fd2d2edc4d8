"""Column profiles: typed versions of ``describe()``, computed in one aggregation.

Spark's ``describe()`` returns every statistic as a string and skips
timestamps. These return numbers as doubles (means from exact decimal sums,
so they do not depend on partitioning) and minimum / maximum as text
compared the way Spark orders the column (strings by their UTF-8 bytes), so a
profile can be compared, stored or joined like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.trips import exact_mean

STATISTICS = ("count", "mean", "stddev", "min", "max")


def describe_columns(df: DataFrame, columns) -> DataFrame:
    """One row per statistic (count, mean, sample stddev, min, max) and one double column per input column.

    Statistics are over non-null values; stddev is null with fewer than two.
    """
    stats = []
    for name in columns:
        c = F.col(name).cast("double")
        stats += [
            F.count(c).cast("double").alias(f"{name}__count"),
            exact_mean(c).alias(f"{name}__mean"),
            F.stddev_samp(c).alias(f"{name}__stddev"),
            F.min(c).alias(f"{name}__min"),
            F.max(c).alias(f"{name}__max"),
        ]
    one = df.agg(*stats)
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{name}__{s}`" for name in columns) for s in STATISTICS
    )
    return one.select(F.expr(f"stack({len(STATISTICS)}, {rows})").alias("summary", *columns))


def describe_all(df: DataFrame, numeric, text) -> DataFrame:
    """One row per column: count, mean and stddev (numeric columns only) and min / max as text.

    Integers print in decimal; text compares by UTF-8 bytes with no trimming.
    Columns with only nulls give count 0 and null statistics.
    """
    aggs = []
    for name in list(numeric) + list(text):
        c = F.col(name)
        is_num = name in numeric
        aggs += [
            F.count(c).alias(f"{name}__count"),
            (exact_mean(c) if is_num else F.lit(None).cast("double")).alias(f"{name}__mean"),
            (F.stddev_samp(c.cast("double")) if is_num else F.lit(None).cast("double")).alias(f"{name}__stddev"),
            F.min(c).cast("string").alias(f"{name}__min"),
            F.max(c).cast("string").alias(f"{name}__max"),
        ]
    names = list(numeric) + list(text)
    rows = ", ".join(f"'{n}', `{n}__count`, `{n}__mean`, `{n}__stddev`, `{n}__min`, `{n}__max`" for n in names)
    return df.agg(*aggs).select(
        F.expr(f"stack({len(names)}, {rows})").alias("column_name", "count", "mean", "stddev", "min", "max")
    )
