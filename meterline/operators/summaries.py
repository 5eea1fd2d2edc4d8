"""Summaries of trips that can be stored per month and added up exactly for any run of months.

Counts and sums of whole minutes are exact numbers, so a mean or a standard
deviation over several months equals that of one pass over their trips. Distinct
routes are HyperLogLog sketches, whose union is the sketch of the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.trips import SHARED_TRIP

#: Base-2 logarithm of the registers of a route sketch: a standard error of 0.8 %.
SKETCH_SIZE = 14

TRIP_SUMMARY_COLUMNS = [
    ("TaxiType", "string"),
    ("PickupLocationId", "int"),
    ("trips", "bigint"),
    ("shared_trips", "bigint"),
    ("timed_trips", "bigint"),
    ("minutes", "decimal(38,0)"),
    ("squared_minutes", "decimal(38,0)"),
    ("routes", "binary"),
]


def summarise_trips(facts: DataFrame) -> DataFrame:
    """A row of ``TRIP_SUMMARY_COLUMNS`` for each taxi type and pickup zone."""
    minutes = F.col("TripTimeInMinutes").cast("decimal(18,0)")  # durations are whole minutes
    route = F.shiftleft(F.col("PickupLocationId").cast("long"), 32) + F.col("DropLocationId")
    return facts.groupBy("TaxiType", "PickupLocationId").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("TripType") == SHARED_TRIP).alias("shared_trips"),
        F.count(minutes).alias("timed_trips"),
        F.sum(minutes).cast("decimal(38,0)").alias("minutes"),
        F.sum(minutes * minutes).cast("decimal(38,0)").alias("squared_minutes"),
        F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes"),
    )


def merged_summary() -> list[Column]:
    """Aggregates that turn summaries into trips, shared trips, mean and deviation of minutes, and distinct routes."""
    timed, minutes = F.sum("timed_trips").cast("decimal(20,0)"), F.sum("minutes")
    spread = timed * F.sum("squared_minutes") - minutes * minutes
    return [
        F.sum("trips").alias("trips"),
        F.sum("shared_trips").alias("shared_trips"),
        F.when(timed > 0, minutes.cast("double") / timed.cast("double")).alias("mean_minutes"),
        F.when(timed > 1, F.sqrt(spread.cast("double") / (timed * (timed - 1)).cast("double"))).alias("sd_minutes"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
    ]
