"""Facts and dimensions for the report jobs, from landed tables or from a loaded warehouse.

The ``source`` of every job is either a tables folder (a path), a ``Warehouse``
or a ``WarehouseVersion``. From a folder, a fact for several months is one plan: the
months' files are selected by name, ``ProcessMonth`` comes from the file name,
and deduplication keys on it, so repeats are removed within a month and never
across months. From a warehouse, the stored month partitions are read
directly (partition pruning, no re-cleaning), which is how reports should run
once the months are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, FHV, GREEN, YELLOW, FeedSpec
from meterline.months import Month, parse_months
from meterline.operators.cleaning import clean_fhv, clean_metered
from meterline.operators.conform import fhv_fact, label_feed, metered_fact
from meterline.operators.dimensions import (
    base_dimension,
    payment_type_dimension,
    rate_code_dimension,
    zone_dimension,
)
from meterline.operators.joins import enrich_fhv
from meterline.sources.tables import landed_months, lines_of_file, read_table
from meterline.versions import WarehouseVersion
from meterline.warehouse import Warehouse

#: Sources whose facts and dimensions are ready to read.
STORED = (Warehouse, WarehouseVersion)
DEFAULT_MONTH = "2024-02"
LANDED_MONTHS = ("2024-01", "2024-02", "2024-03")


def feed_fact(spark: SparkSession, tables_dir, feed: FeedSpec, months=DEFAULT_MONTH, window: Month | None = None) -> DataFrame:
    """Cleaned, conformed fact rows of a feed for one or more landed months (with ``ProcessMonth``).

    ``tables_dir`` is a tables folder or a ``Warehouse`` holding the months.
    """
    if isinstance(tables_dir, STORED):
        keys = [m.yyyymm for m in parse_months(months)]
        stored = tables_dir.table(feed.fact_table).where(F.col("ProcessMonth").isin(keys))
        if window is not None:
            stored = stored.where((F.col("PickupTime") >= window.start()) & (F.col("DropTime") < window.end()))
        return stored
    raw = landed_months(spark, tables_dir, feed, months)
    if feed.metered:
        return metered_fact(clean_metered(raw, feed, window), feed)
    return fhv_fact(clean_fhv(raw, feed, window), feed)


def green_fact(spark: SparkSession, tables_dir: str, months=DEFAULT_MONTH) -> DataFrame:
    return feed_fact(spark, tables_dir, GREEN, months)


def fhv_fact_rows(spark: SparkSession, tables_dir: str, months=DEFAULT_MONTH) -> DataFrame:
    return feed_fact(spark, tables_dir, FHV, months)


def labelled_facts(spark: SparkSession, tables_dir: str, months=DEFAULT_MONTH, feeds=FEEDS, columns=None) -> DataFrame:
    """Fact rows of several feeds with a ``TaxiType`` label, repeats kept.

    ``columns`` selects the shared columns carried (all feeds have
    PickupTime, DropTime, the two zone ids, the date parts, the minutes and
    the trip type); it defaults to those plus ``ProcessMonth``.
    """
    if columns is None:
        columns = [
            "PickupTime",
            "DropTime",
            "PickupLocationId",
            "DropLocationId",
            "TripYear",
            "TripMonth",
            "TripDay",
            "TripTimeInMinutes",
            "TripType",
            "ProcessMonth",
        ]
    parts = [label_feed(feed_fact(spark, tables_dir, feed, months).select(*columns), feed.label) for feed in feeds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def zones_dimension(spark: SparkSession, tables_dir) -> DataFrame:
    if isinstance(tables_dir, STORED):
        return tables_dir.table("DimTaxiZones")
    return zone_dimension(read_table(spark, tables_dir, "zones"))


def bases_dimension(spark: SparkSession, tables_dir) -> DataFrame:
    if isinstance(tables_dir, STORED):
        return tables_dir.table("DimFHVBases")
    return base_dimension(read_table(spark, tables_dir, "dispatch_bases"))


def rate_codes_dimension(spark: SparkSession, tables_dir) -> DataFrame:
    if isinstance(tables_dir, STORED):
        return tables_dir.table("DimRateCodes")
    return rate_code_dimension(lines_of_file(spark, tables_dir, "lookup_lines", "rate_codes.json"))


def payment_types_dimension(spark: SparkSession, tables_dir) -> DataFrame:
    if isinstance(tables_dir, STORED):
        return tables_dir.table("DimPaymentTypes")
    return payment_type_dimension(lines_of_file(spark, tables_dir, "lookup_lines", "payment_types.json"))


def enriched_fhv(spark: SparkSession, tables_dir: str, months=DEFAULT_MONTH) -> DataFrame:
    """For-hire facts joined to the base dimension (16 columns, plus ``ProcessMonth``)."""
    return enrich_fhv(fhv_fact_rows(spark, tables_dir, months), bases_dimension(spark, tables_dir))
