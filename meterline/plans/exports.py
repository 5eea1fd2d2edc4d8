"""Exports and table lifecycles: CSV and Parquet copies, managed versus external tables,
appending from a fresh session and registering existing files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.feeds import FHV, GREEN, YELLOW
from meterline.months import Month
from meterline.operators.clustering import clustered
from meterline.operators.sketches import ROUTE
from meterline.plans.facts import DEFAULT_MONTH, LANDED_MONTHS, feed_fact
from meterline.schemas import FHV_FACT_COLUMNS, METERED_FACT_COLUMNS, ddl
from meterline.sources.files import read_csv_export, read_parquet, write_csv, write_parquet
from meterline.warehouse import (
    Warehouse,
    drop_table,
    has_data_files,
    register_external,
    save_external,
    save_managed,
    table_properties,
)
from meterline.workspace import run_folder

#: Small enough that a file of clustered trips has many row groups, each with a narrow range.
ROW_GROUP_BYTES = 16 << 20


def _schema(columns) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))


def distinct_route_count(df: DataFrame) -> DataFrame:
    """Distinct (pickup, drop-off) pairs over all rows; a pair holding a null counts as a value."""
    return df.select(*ROUTE).distinct().agg(F.count(F.lit(1)).alias("routes"))


def distinct_routes_csv_parquet(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, folder: str | None = None) -> DataFrame:
    """Export the green fact of a month as CSV and as Parquet, count distinct routes from each copy."""
    folder = folder or run_folder(spark, "distinct_routes_csv_parquet")
    fact = feed_fact(spark, tables_dir, GREEN, month).drop("ProcessMonth")
    csv_path, parquet_path = f"{folder}/csv", f"{folder}/parquet"
    write_parquet(fact, parquet_path)
    write_csv(read_parquet(spark, parquet_path), csv_path)
    from_csv = distinct_route_count(read_csv_export(spark, csv_path, _schema(METERED_FACT_COLUMNS))).select(
        F.lit("csv").alias("copy"), "routes"
    )
    from_parquet = distinct_route_count(read_parquet(spark, parquet_path)).select(F.lit("parquet").alias("copy"), "routes")
    both = from_csv.unionByName(from_parquet)
    return both.agg(
        F.max(F.when(F.col("copy") == "csv", F.col("routes"))).alias("routes_from_csv"),
        F.max(F.when(F.col("copy") == "parquet", F.col("routes"))).alias("routes_from_parquet"),
    )


def export_single_csv(df: DataFrame, path: str) -> None:
    """One CSV data file with a header line and ``yyyy-MM-dd HH:mm:ss.S`` timestamps.

    A single file is written by one task by definition; the work before it
    stays parallel because the export repartitions (a shuffle) rather than
    coalesces.
    """
    write_csv(df, path, files=1)


def green_fact_csv_export(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, folder: str | None = None) -> DataFrame:
    """Export one month of the green fact as a single CSV file and read it back with the fact types."""
    folder = folder or run_folder(spark, "green_fact_csv_export")
    path = f"{folder}/FactGreenTaxiTripData_{Month.parse(month).yyyymm}"
    export_single_csv(feed_fact(spark, tables_dir, GREEN, month).drop("ProcessMonth"), path)
    return read_csv_export(spark, path, _schema(METERED_FACT_COLUMNS))


_LIFECYCLE = T.StructType(
    [
        T.StructField("table_kind", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("files_left", T.BooleanType()),
        T.StructField("rows_after_reregister", T.LongType()),
    ]
)


def table_lifecycle(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, folder: str | None = None) -> DataFrame:
    """Save a fact as a managed and as an external table, describe, drop, and see what each drop leaves.

    Dropping a managed table removes its files; dropping an external table
    leaves them, and registering the folder again gives the same rows back.
    """
    folder = folder or run_folder(spark, "table_lifecycle")
    database = f"lifecycle_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}/{database}.db'")
    fact = feed_fact(spark, tables_dir, GREEN, month).drop("ProcessMonth")
    managed, external = f"`{database}`.`green_fact_managed`", f"`{database}`.`green_fact_external`"
    external_path = f"{folder}/external/green_fact"
    save_external(fact, external, external_path)
    save_managed(spark.table(external), managed)
    results = []
    for name in (managed, external):
        props = table_properties(spark, name)
        kind, location = props.get("Type", "").upper(), props.get("Location", "")
        rows = spark.table(name).count()
        drop_table(spark, name)
        left = has_data_files(spark, location)
        again = None
        if kind == "EXTERNAL":
            again_name = f"`{database}`.`green_fact_reregistered`"
            register_external(spark, again_name, location)
            again = spark.table(again_name).count()
        results.append((kind, props.get("Provider", "").lower(), rows, left, again))
    return spark.createDataFrame(results, _LIFECYCLE)


def external_append_new_session(spark: SparkSession, tables_dir: str, first="2024-01", second="2024-02", folder: str | None = None) -> DataFrame:
    """Append a month to an external fact from a session whose catalog does not know the table.

    The first session stores ``first`` and its catalog entry is then dropped
    (files stay), as a new application with an in-memory catalog would find
    it. The second session registers the existing folder before appending
    ``second``, so nothing stored is replaced. Returns rows per month read
    from the folder.
    """
    root = folder or run_folder(spark, "external_append_new_session")
    database = f"append_{uuid.uuid4().hex[:10]}"
    columns = METERED_FACT_COLUMNS + [("ProcessMonth", "int")]
    first_wh = Warehouse(spark, root, database).create()
    first_wh.replace_fact_month(feed_fact(spark, tables_dir, YELLOW, first), YELLOW.fact_table, columns, first)
    spark.sql(f"DROP TABLE {first_wh.qualified(YELLOW.fact_table)}")
    second_session = spark.newSession()
    second_wh = Warehouse(second_session, root, database).create()
    second_wh.append_fact_month(feed_fact(second_session, tables_dir, YELLOW, second), YELLOW.fact_table, columns, second)
    stored = spark.read.parquet(first_wh.fact_path(YELLOW.fact_table))
    return stored.groupBy("ProcessMonth").agg(F.count(F.lit(1)).alias("rows"))


def register_existing_fact_files(spark: SparkSession, tables_dir: str, months=LANDED_MONTHS, folder: str | None = None) -> DataFrame:
    """Expose month-partitioned for-hire fact files as a table from a new session, without rewriting."""
    root = folder or run_folder(spark, "register_existing_fact_files")
    path = f"{root}/FactFhvTaxiTripData"
    columns = [name for name, _ in FHV_FACT_COLUMNS] + ["ProcessMonth"]
    write_parquet(feed_fact(spark, tables_dir, FHV, months).select(*columns), path, partition_by=["ProcessMonth"])
    other = spark.newSession()
    database = f"registered_{uuid.uuid4().hex[:10]}"
    other.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}.db'")
    table = f"`{database}`.`FactFhvTaxiTripData`"
    register_external(other, table, path)
    return other.table(table).groupBy("ProcessMonth").agg(F.count(F.lit(1)).alias("rows"))


def write_clustered_trips(trips: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES, files: int | None = None) -> None:
    """Write trips so that a filter on ``PickupLocationId``, ``TripDay`` or both reads few row groups.

    A day counts eight times, so that the days of a month spread about as wide as the zones.
    """
    near = clustered(trips, [F.col("PickupLocationId"), F.col("TripDay") * 8], files=files)
    near.write.option("parquet.block.size", row_group_bytes).parquet(path)


def clustered_trip_files(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, folder: str | None = None) -> DataFrame:
    """Export the yellow trips of a month clustered by zone and day, and list what each file covers."""
    path = f"{folder or run_folder(spark, 'clustered_trip_files')}/trips"
    write_clustered_trips(feed_fact(spark, tables_dir, YELLOW, month), path)
    return (
        read_parquet(spark, path)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("PickupLocationId").alias("least_zone"),
            F.max("PickupLocationId").alias("greatest_zone"),
            F.min("TripDay").alias("first_day"),
            F.max("TripDay").alias("last_day"),
        )
    )
