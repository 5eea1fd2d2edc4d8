"""Data-quality jobs over the raw landed feeds: rule audits, repeats and late rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, FHV, GREEN, YELLOW, FeedSpec, file_month_start, file_process_month
from meterline.months import Month
from meterline.operators.cleaning import NOT_COMPARED, cleaning_audit, rule_counts
from meterline.plans.facts import DEFAULT_MONTH
from meterline.sources.tables import landed_month, landed_rows
from meterline.streaming.jobs import row_prints


def _audit(spark: SparkSession, tables_dir: str, feed: FeedSpec, month) -> DataFrame:
    month = Month.parse(month)
    return cleaning_audit(landed_month(spark, tables_dir, feed, month), feed, month)


def yellow_cleaning_audit(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rows of one landed yellow month before and after each cleaning rule."""
    return _audit(spark, tables_dir, YELLOW, month)


def green_cleaning_audit(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rows of one landed green month before and after each cleaning rule."""
    return _audit(spark, tables_dir, GREEN, month)


def fhv_cleaning_audit(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rows of one landed for-hire month before and after each cleaning rule."""
    return _audit(spark, tables_dir, FHV, month)


def feed_repeats(raw: DataFrame, label: str) -> DataFrame:
    """Raw, distinct and repeated rows per landing file, and rows repeated across a month's files.

    Rows are compared by two 64-bit hashes of their content, so whole rows are
    never shuffled. They are first collapsed per (file, content) with a partial
    aggregate; the number of files holding each content within its file month
    then comes from a window over those. A content landed in many copies is
    collapsed before either shuffle.
    """
    content = ["print", "print2"]
    rows = raw.select("source_file", *row_prints([c for c in raw.columns if c not in NOT_COMPARED]))
    per_file = rows.groupBy("source_file", *content).agg(F.count(F.lit(1)).alias("_n"))
    files = raw.select("source_file").distinct().groupBy(file_month_start()).count()
    if files.where(F.col("count") > 1).isEmpty():  # one file a month: nothing can repeat across files
        shared = per_file.withColumn("_files", F.lit(1))
    else:
        dated = per_file.withColumn("_month", file_month_start())
        shared = dated.withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy("_month", *content)))
    return shared.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_files") > 1, 1)).alias("cross_file_repeats"),
    ).select(
        F.lit(label).alias("feed"),
        "source_file",
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "cross_file_repeats",
    )


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, distinct and repeated row counts per landing file of each feed, before any cleaning."""
    parts = [feed_repeats(landed_rows(spark, tables_dir, feed), feed.label) for feed in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def late_rows(raw: DataFrame, feed: FeedSpec, label: str) -> DataFrame:
    """Per landing file: rows with pickup or drop-off outside the month the file is named for."""
    start = file_month_start()
    end = start + F.expr("INTERVAL 1 MONTH")
    pickup, dropoff = F.col(feed.pickup), F.col(feed.dropoff)
    far = (pickup < start - F.expr("INTERVAL 365 DAYS")) | (pickup > start + F.expr("INTERVAL 365 DAYS"))
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pickup < start, 1)).alias("pickup_before"),
        F.count(F.when(pickup >= end, 1)).alias("pickup_after"),
        F.count(F.when(dropoff >= end, 1)).alias("dropoff_after"),
        F.count(F.when(far, 1)).alias("far_off"),
    ).select(F.lit(label).alias("feed"), "*")


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early rows per landing file of every feed."""
    parts = [late_rows(landed_rows(spark, tables_dir, feed), feed, feed.label) for feed in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def cleaning_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landed month: raw rows, rows left after each cleaning rule, and in-window rows.

    One pass per feed over all its files; the months are those that the files are named for. ``positive_rows`` equals
    ``raw_rows`` for the for-hire feed, which has no measure rule; ``fact_rows``
    is the number of rows the month's fact stores.
    """
    parts = []
    for feed in FEEDS:
        landed = landed_rows(spark, tables_dir, feed).withColumn("ProcessMonth", file_process_month("source_file"))
        counts = rule_counts(landed.where(F.col("ProcessMonth").isNotNull()), feed, by=["ProcessMonth"])
        parts.append(
            counts.select(
                F.lit(feed.label).alias("feed"),
                "ProcessMonth",
                F.col("raw").alias("raw_rows"),
                F.col("first").alias("positive_rows"),
                F.col("located").alias("located_rows"),
                F.col("distinct").alias("fact_rows"),
                F.col("in_window").alias("in_window_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
