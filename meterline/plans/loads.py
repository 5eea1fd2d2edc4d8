"""Warehouse load jobs: dimension and fact loads, the monthly load and its scenarios.

Every job accepts a ``Warehouse``; without one it makes a fresh warehouse (own
database, own folder under the shared work area) so that each run stands
alone.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.feeds import FHV, GREEN, YELLOW, FeedSpec
from meterline.months import Month, parse_months
from meterline.operators.cleaning import observed_clean, observed_counts
from meterline.operators.conform import fhv_fact, metered_fact
from meterline.plans.facts import (
    DEFAULT_MONTH,
    LANDED_MONTHS,
    bases_dimension,
    feed_fact,
    payment_types_dimension,
    rate_codes_dimension,
    zones_dimension,
)
from meterline.schemas import FHV_FACT_COLUMNS, METERED_FACT_COLUMNS, WAREHOUSE_LAYOUT
from meterline.sources.landing import LandingFolder
from meterline.sources.tables import landed_months
from meterline.warehouse import Warehouse
from meterline.workspace import run_folder

DIMENSION_TABLES = ("DimTaxiZones", "DimRateCodes", "DimPaymentTypes", "DimFHVBases")
FACT_TABLES = ("FactYellowTaxiTripData", "FactGreenTaxiTripData", "FactFhvTaxiTripData")


#: Columns of the three facts together.
ALL_FACT_COLUMNS = [
    "VendorID",
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "BaseLicenseNumber",
    "PassengerCount",
    "TripDistance",
    "TotalAmount",
    "PaymentType",
    "TripYear",
    "TripMonth",
    "TripDay",
    "TripTimeInMinutes",
    "TripType",
    "ProcessMonth",
]


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose after some of its table writes."""


def scratch_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A new warehouse (database and folder) for one run of ``job``."""
    database = f"taxi_warehouse_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, run_folder(spark, job), database).create()


def _fact_columns(feed: FeedSpec):
    return (METERED_FACT_COLUMNS if feed.metered else FHV_FACT_COLUMNS) + [("ProcessMonth", "int")]


def load_fact_month(spark: SparkSession, tables_dir: str, feed: FeedSpec, month, warehouse: Warehouse) -> DataFrame:
    """Clean one landed month of a feed into its fact partition and publish the stored month."""
    month = Month.parse(month)
    warehouse.create()
    warehouse.replace_fact_month(feed_fact(spark, tables_dir, feed, month), feed.fact_table, _fact_columns(feed), month)
    warehouse.publish_fact_view(feed.fact_table, month)
    return warehouse.fact_month(feed.fact_table, month)


def _fact_load(spark, tables_dir, feed, month, warehouse, job) -> DataFrame:
    month = Month.parse(month)
    return load_fact_month(spark, tables_dir, feed, month, warehouse or scratch_warehouse(spark, job))


def yellow_fact_load(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Store one landed month of yellow trips as the yellow fact partition for that month."""
    return _fact_load(spark, tables_dir, YELLOW, month, warehouse, "yellow_fact_load")


def green_fact_load(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Store one landed month of green trips as the green fact partition for that month."""
    return _fact_load(spark, tables_dir, GREEN, month, warehouse, "green_fact_load")


def fhv_fact_load(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Store all landed files of one for-hire month as that month's fact partition."""
    return _fact_load(spark, tables_dir, FHV, month, warehouse, "fhv_fact_load")


def dimension_sources(spark: SparkSession, tables_dir: str):
    return {
        "DimTaxiZones": lambda: zones_dimension(spark, tables_dir),
        "DimRateCodes": lambda: rate_codes_dimension(spark, tables_dir),
        "DimPaymentTypes": lambda: payment_types_dimension(spark, tables_dir),
        "DimFHVBases": lambda: bases_dimension(spark, tables_dir),
    }


def _dimension_load(spark, tables_dir, table, warehouse, job) -> DataFrame:
    wh = warehouse or scratch_warehouse(spark, job)
    return wh.create().replace_dimension(dimension_sources(spark, tables_dir)[table](), table)


def zone_dimension_load(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the zone dimension with the zone lookup, unchanged."""
    return _dimension_load(spark, tables_dir, "DimTaxiZones", warehouse, "zone_dimension_load")


def rate_code_dimension_load(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the rate-code dimension with the rate codes that parse."""
    return _dimension_load(spark, tables_dir, "DimRateCodes", warehouse, "rate_code_dimension_load")


def payment_type_dimension_load(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the payment-type dimension with the payment type lookup."""
    return _dimension_load(spark, tables_dir, "DimPaymentTypes", warehouse, "payment_type_dimension_load")


def base_dimension_load(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the dispatch-base dimension with the flattened base records."""
    return _dimension_load(spark, tables_dir, "DimFHVBases", warehouse, "base_dimension_load")


def run_monthly_load(
    spark: SparkSession,
    tables_dir: str,
    month,
    warehouse: Warehouse,
    stop_after: int | None = None,
    parallel: bool = True,
    audit: bool = False,
) -> dict[str, dict[str, int]]:
    """Load the four dimensions and three facts of ``month``; any failing step fails the run.

    The month is validated before anything is written. The seven table
    writes read only landed data, never each other, so they are submitted as
    concurrent Spark jobs; the run waits for all of them and raises the first
    failure. ``stop_after`` stops the run on purpose after that many table
    writes, in order (to exercise restarts). With ``audit`` the fact writes
    observe their cleaning rules and the run returns the counts per fact table.
    """
    month = Month.parse(month)
    warehouse.create()
    audits: dict[str, dict[str, int]] = {}

    def write_fact(feed: FeedSpec) -> None:
        if audit:
            _observed_fact_write(spark, tables_dir, feed, month, warehouse, audits)
        else:
            warehouse.replace_fact_month(feed_fact(spark, tables_dir, feed, month), feed.fact_table, _fact_columns(feed), month)

    steps = [(table, lambda t=table, src=src: warehouse.replace_dimension(src(), t)) for table, src in dimension_sources(spark, tables_dir).items()]
    steps += [(feed.fact_table, lambda f=feed: write_fact(f)) for feed in (YELLOW, GREEN, FHV)]
    if stop_after is not None or not parallel:
        for done, (_, step) in enumerate(steps):
            if stop_after is not None and done >= stop_after:
                raise LoadInterrupted(f"stopped after {done} of {len(steps)} table writes")
            step()
    else:
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            futures = [pool.submit(step) for _, step in steps]
            errors = [f.exception() for f in futures]
        failed = [e for e in errors if e is not None]
        if failed:
            raise failed[0]
    for table in FACT_TABLES:
        warehouse.publish_fact_view(table, month)
    return audits


def _observed_fact_write(spark, tables_dir, feed: FeedSpec, month: Month, warehouse: Warehouse, audits: dict) -> None:
    raw = landed_months(spark, tables_dir, feed, month)
    cleaned, observations = observed_clean(raw, feed, month)
    fact = metered_fact(cleaned, feed) if feed.metered else fhv_fact(cleaned, feed)
    warehouse.replace_fact_month(fact, feed.fact_table, _fact_columns(feed), month)
    audits[feed.fact_table] = observed_counts(observations)


_AUDIT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ProcessMonth", T.IntegerType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("positive_rows", T.LongType()),
        T.StructField("located_rows", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("in_window_rows", T.LongType()),
    ]
)


def monthly_load_audit(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the monthly load and report, per fact, the rows left after each cleaning rule.

    The counts are observed while the facts are written (no second pass over
    the landed rows): raw rows of the month's files, rows with positive
    measures (all rows for for-hire trips), rows with both zones, rows after
    deduplication (the rows stored for the month) and how many of those lie
    in the month window.
    """
    month = Month.parse(month)
    wh = warehouse or scratch_warehouse(spark, "monthly_load_audit")
    audits = run_monthly_load(spark, tables_dir, month, wh, audit=True)
    rows = [
        (table, month.yyyymm, c["raw"], c["positive"], c["located"], c["deduplicated"], c["in_window"])
        for table, c in audits.items()
    ]
    return spark.createDataFrame(sorted(rows), _AUDIT)


def stored_rows(warehouse: Warehouse, month) -> DataFrame:
    """Rows each table holds for ``month`` (whole dimensions, the month's fact partition)."""
    parts = [warehouse.table(t).select(F.lit(t).alias("table_name")) for t in DIMENSION_TABLES]
    parts += [warehouse.fact_month(t, month).select(F.lit(t).alias("table_name")) for t in FACT_TABLES]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def monthly_warehouse_load(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Load one month into the warehouse and report the rows each table holds for it."""
    month = Month.parse(month)
    wh = warehouse or scratch_warehouse(spark, "monthly_warehouse_load")
    run_monthly_load(spark, tables_dir, month, wh)
    return stored_rows(wh, month)


def stored_facts(warehouse: Warehouse, month) -> DataFrame:
    """All fact rows stored for ``month``, with the ``table_name`` they are in; columns a fact lacks are null."""
    parts = [warehouse.fact_month(table, month).withColumn("table_name", F.lit(table)) for table in FACT_TABLES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("table_name", *ALL_FACT_COLUMNS)


def landing_month_load(spark: SparkSession, landing: LandingFolder, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Load one month straight from its landing files; the fact rows stored for it."""
    wh = warehouse or scratch_warehouse(spark, "landing_month_load")
    run_monthly_load(spark, landing, month, wh)
    return stored_facts(wh, month)


def store_facts(spark: SparkSession, tables_dir, month: Month, warehouse: Warehouse, window: Month | None = None) -> None:
    """Replace the month of all three facts; with ``window``, only trips inside it."""

    def store(feed: FeedSpec) -> None:
        warehouse.replace_fact_month(feed_fact(spark, tables_dir, feed, month, window), feed.fact_table, _fact_columns(feed), month)

    with ThreadPoolExecutor(max_workers=3) as pool:
        for future in [pool.submit(store, feed) for feed in (YELLOW, GREEN, FHV)]:
            future.result()


def windowed_month_load(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Store a month's facts with only the trips that begin and end inside the month; the rows stored."""
    month = Month.parse(month)
    wh = (warehouse or scratch_warehouse(spark, "windowed_month_load")).create()
    store_facts(spark, tables_dir, month, wh, window=month)
    for table in FACT_TABLES:
        wh.publish_fact_view(table, month)
    return stored_facts(wh, month)


def _rows_by_month(warehouse: Warehouse) -> DataFrame:
    parts = [warehouse.table(t).select(F.lit(t).alias("table_name"), F.lit(None).cast("int").alias("process_month")) for t in DIMENSION_TABLES]
    parts += [warehouse.table(t).select(F.lit(t).alias("table_name"), F.col("ProcessMonth").alias("process_month")) for t in FACT_TABLES]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "process_month").agg(F.count(F.lit(1)).alias("rows"))


def month_reload_restart(spark: SparkSession, tables_dir: str, first="2024-01", second="2024-02", stop_after: int = 5, warehouse: Warehouse | None = None) -> DataFrame:
    """Load two months, stop a reload of the second part-way, rerun it, report rows per table and month."""
    wh = warehouse or scratch_warehouse(spark, "month_reload_restart")
    run_monthly_load(spark, tables_dir, first, wh)
    run_monthly_load(spark, tables_dir, second, wh)
    try:
        run_monthly_load(spark, tables_dir, second, wh, stop_after=stop_after)
    except LoadInterrupted:
        pass
    run_monthly_load(spark, tables_dir, second, wh)
    return _rows_by_month(wh)


def multi_month_backfill(spark: SparkSession, tables_dir: str, months=LANDED_MONTHS, warehouse: Warehouse | None = None) -> DataFrame:
    """Load several months into the three facts; rows per fact, landed month and pickup month."""
    wh = warehouse or scratch_warehouse(spark, "multi_month_backfill")
    months = parse_months(months)

    def backfill(feed: FeedSpec) -> None:
        # Months of one table go in order: concurrent writes into one table folder would share its commit area.
        for month in months:
            wh.replace_fact_month(feed_fact(spark, tables_dir, feed, month), feed.fact_table, _fact_columns(feed), month)

    with ThreadPoolExecutor(max_workers=3) as pool:
        errors = [f.exception() for f in [pool.submit(backfill, feed) for feed in (YELLOW, GREEN, FHV)]]
    failed = [e for e in errors if e is not None]
    if failed:
        raise failed[0]
    parts = [wh.table(t).select(F.lit(t).alias("table_name"), "ProcessMonth", "TripYear", "TripMonth") for t in FACT_TABLES]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "ProcessMonth", "TripYear", "TripMonth").agg(
        F.count(F.lit(1)).alias("rows")
    )


def published_fact_views(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """After a monthly load, read the shared fact views from another session of the application."""
    wh = scratch_warehouse(spark, "published_fact_views")
    run_monthly_load(spark, tables_dir, month, wh)
    other = spark.newSession()
    parts = []
    for table in FACT_TABLES:
        view = other.table(f"global_temp.{table}")
        parts.append(view.select(F.lit(table).alias("view_name"), F.lit(len(view.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, parts).groupBy("view_name", "columns").agg(F.count(F.lit(1)).alias("rows"))


_SCHEMA_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def schema_report(warehouse: Warehouse) -> DataFrame:
    """Columns of every stored table, checked against the declared layout; raises on any difference."""
    rows, problems = [], []
    for table, layout in WAREHOUSE_LAYOUT.items():
        fields = warehouse.table(table).schema.fields
        stored = [(f.name, f.dataType.simpleString()) for f in fields]
        if stored != list(layout):
            problems.append(f"{table}: stored {stored} but declared {list(layout)}")
        rows += [(table, i + 1, name, dtype) for i, (name, dtype) in enumerate(stored)]
    if problems:
        raise ValueError("warehouse layout differs from the declaration: " + "; ".join(problems))
    return warehouse.spark.createDataFrame(rows, _SCHEMA_REPORT)


def warehouse_schema_report(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Load a month, then validate every stored table's columns, order and types."""
    wh = scratch_warehouse(spark, "warehouse_schema_report")
    run_monthly_load(spark, tables_dir, month, wh)
    return schema_report(wh)
