"""Figures for any run of months, from summaries that are stored per month and renewed with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import GREEN, YELLOW
from meterline.months import Month, parse_months
from meterline.operators.joins import skew_safe_join, zone_boroughs
from meterline.operators.reports import shared_pickups, shared_trips_by_borough_from_counts
from meterline.operators.summaries import TRIP_SUMMARY_COLUMNS, merged_summary, summarise_trips
from meterline.plans.facts import LANDED_MONTHS, enriched_fhv, feed_fact, labelled_facts, zones_dimension
from meterline.plans.loads import run_monthly_load, scratch_warehouse, store_facts
from meterline.warehouse import Warehouse

TRIP_SUMMARIES = "TripSummaries"
SHARED_PICKUPS = "SharedPickups"
_MONTH = ("ProcessMonth", "int")
_SHARED_COLUMNS = [("TaxiType", "string"), ("PickupLocationId", "int"), ("n", "bigint"), _MONTH]


def renew_trip_summary(spark: SparkSession, warehouse: Warehouse, month) -> None:
    """Summarise the stored trips of one month again, in place of its older summary."""
    columns = ["PickupLocationId", "DropLocationId", "TripTimeInMinutes", "TripType"]
    summary = summarise_trips(labelled_facts(spark, warehouse, month, columns=columns))
    warehouse.replace_fact_month(summary, TRIP_SUMMARIES, [*TRIP_SUMMARY_COLUMNS, _MONTH], month)


def trip_summary_by_borough(warehouse: Warehouse, zones: DataFrame, periods: list[tuple]) -> DataFrame:
    """Trip figures per pickup borough and taxi type for each ``(first month, last month)``.

    Only summaries are read. A zone listed in several boroughs counts in each;
    trips of unlisted zones have a null borough.
    """
    ranges = [(Month.parse(first).yyyymm, Month.parse(last).yyyymm) for first, last in periods]
    spans = F.array(*(F.struct(F.lit(first).alias("first_month"), F.lit(last).alias("last_month")) for first, last in ranges))
    within = F.filter(spans, lambda span: F.col("ProcessMonth").between(span["first_month"], span["last_month"]))
    summaries = warehouse.table(TRIP_SUMMARIES).select("*", F.inline(within))
    boroughs = zone_boroughs(zones).withColumnRenamed("LocationID", "PickupLocationId")
    placed = skew_safe_join(summaries, boroughs, ["PickupLocationId"], "left")
    return placed.groupBy("Borough", "TaxiType", "first_month", "last_month").agg(*merged_summary())


def period_trip_summary(
    spark: SparkSession, tables_dir, months=LANDED_MONTHS, reloaded="2024-02", warehouse: Warehouse | None = None
) -> DataFrame:
    """Load some months, reload one with only the trips inside it, and summarise every run of months."""
    wh = (warehouse or scratch_warehouse(spark, "period_trip_summary")).create()
    months, reloaded = parse_months(months), Month.parse(reloaded)
    for month, window in [*((month, None) for month in months), (reloaded, reloaded)]:
        store_facts(spark, tables_dir, month, wh, window)
        renew_trip_summary(spark, wh, month)
    periods = [(first, last) for first in months for last in months if first <= last]
    return trip_summary_by_borough(wh, zones_dimension(spark, tables_dir), periods)


def renew_shared_pickups(spark: SparkSession, warehouse: Warehouse, month) -> None:
    """Count the shared trips of one stored month again, by pickup zone and taxi type."""
    green, yellow = (feed_fact(spark, warehouse, feed, month) for feed in (GREEN, YELLOW))
    counts = shared_pickups(green, yellow, enriched_fhv(spark, warehouse, month)).groupBy("TaxiType", "PickupLocationId")
    warehouse.replace_fact_month(counts.agg(F.count("*").alias("n")), SHARED_PICKUPS, _SHARED_COLUMNS, month)


def shared_trips_in_period(warehouse: Warehouse, first, last) -> DataFrame:
    """The report of shared trips by borough over a run of months, from their stored counts."""
    in_period = F.col("ProcessMonth").between(Month.parse(first).yyyymm, Month.parse(last).yyyymm)
    counts = warehouse.table(SHARED_PICKUPS).where(in_period).groupBy("PickupLocationId", "TaxiType").agg(F.sum("n").alias("n"))
    return shared_trips_by_borough_from_counts(warehouse.table("DimTaxiZones"), counts)


def shared_trips_by_period(spark: SparkSession, tables_dir, months=LANDED_MONTHS, warehouse: Warehouse | None = None) -> DataFrame:
    """Load some months, count the shared trips of each once, and report on all of them together."""
    wh = warehouse or scratch_warehouse(spark, "shared_trips_by_period")
    for month in parse_months(months):
        run_monthly_load(spark, tables_dir, month, wh)
        renew_shared_pickups(spark, wh, month)
    return shared_trips_in_period(wh, min(parse_months(months)), max(parse_months(months)))
