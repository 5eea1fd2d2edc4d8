"""Read the landed Parquet tables of a tables folder (``<dir>/<name>.parquet``).

Month selection is by landing-file name, never by pickup time: a late row stays
with the file it landed in. The selection is a ``startswith`` on
``source_file``, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FeedSpec, file_process_month
from meterline.months import Month, parse_months
from meterline.sources.landing import LandingFolder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | LandingFolder, name: str) -> DataFrame:
    """A table of the folder; of a landing folder, the lookup of that name."""
    if isinstance(tables_dir, LandingFolder):
        return tables_dir.lookup(spark, name)
    return spark.read.parquet(table_path(tables_dir, name))


def landed_rows(spark: SparkSession, tables_dir: str, feed: FeedSpec) -> DataFrame:
    """Every landed row of a feed, all months, raw."""
    return read_table(spark, tables_dir, feed.table)


def landed_month(spark: SparkSession, tables_dir: str, feed: FeedSpec, month) -> DataFrame:
    """Raw rows of the landing files named for one month (all files of that month)."""
    month = Month.parse(month)
    return landed_rows(spark, tables_dir, feed).where(feed.month_files(month))


def landed_months(spark: SparkSession, tables_dir: str, feed: FeedSpec, months) -> DataFrame:
    """Raw rows of several months plus ``ProcessMonth`` (yyyymm of the file's month)."""
    months = parse_months(months)
    if isinstance(tables_dir, LandingFolder):
        return tables_dir.trips(spark, feed, months).withColumn("ProcessMonth", file_process_month("source_file"))
    rows = landed_rows(spark, tables_dir, feed).where(feed.months_files(months))
    if len(months) == 1:
        return rows.withColumn("ProcessMonth", F.lit(months[0].yyyymm))
    return rows.withColumn("ProcessMonth", file_process_month("source_file"))


def lines_of_file(spark: SparkSession, tables_dir: str, table: str, file_name: str) -> DataFrame:
    """``(file_name, line_no, line)`` rows of one landed text file."""
    if isinstance(tables_dir, LandingFolder):
        return tables_dir.lines(spark, file_name)
    return read_table(spark, tables_dir, table).where(F.col("file_name") == file_name)
