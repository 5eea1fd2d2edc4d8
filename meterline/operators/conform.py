"""Conform cleaned trips to the fact layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.feeds import FeedSpec
from meterline.functions.trips import date_parts, duration_minutes, trip_type

SHARED_RATE_CODE = 6  # metered rate code of a shared ride
SHARED_REQUEST_FLAG = 1  # for-hire SR_Flag of a shared ride request


def _process_month(df: DataFrame) -> list:
    return [F.col("ProcessMonth").cast("int").alias("ProcessMonth")] if "ProcessMonth" in df.columns else []


def metered_fact(cleaned: DataFrame, feed: FeedSpec, carry=()) -> DataFrame:
    """The 14 metered fact columns (plus ``ProcessMonth`` when present, and the columns in ``carry``)."""
    pickup, dropoff = F.col(feed.pickup), F.col(feed.dropoff)
    return cleaned.select(
        F.col("VendorID").cast("int").alias("VendorID"),
        F.col("passenger_count").cast("int").alias("PassengerCount"),
        F.col("trip_distance").cast("double").alias("TripDistance"),
        pickup.alias("PickupTime"),
        dropoff.alias("DropTime"),
        F.col(feed.pickup_zone).cast("int").alias("PickupLocationId"),
        F.col(feed.dropoff_zone).cast("int").alias("DropLocationId"),
        F.col("total_amount").cast("double").alias("TotalAmount"),
        F.col("payment_type").cast("int").alias("PaymentType"),
        *date_parts(pickup),
        duration_minutes(pickup, dropoff).alias("TripTimeInMinutes"),
        trip_type(F.col("RatecodeID") == SHARED_RATE_CODE).alias("TripType"),
        *_process_month(cleaned),
        *carry,
    )


def fhv_fact(cleaned: DataFrame, feed: FeedSpec, carry=()) -> DataFrame:
    """The 10 for-hire fact columns (plus ``ProcessMonth`` when present, and the columns in ``carry``).

    The base licence is kept verbatim: case and surrounding spaces stay.
    """
    pickup, dropoff = F.col(feed.pickup), F.col(feed.dropoff)
    return cleaned.select(
        pickup.alias("PickupTime"),
        dropoff.alias("DropTime"),
        F.col(feed.pickup_zone).cast("int").alias("PickupLocationId"),
        F.col(feed.dropoff_zone).cast("int").alias("DropLocationId"),
        F.col("Dispatching_base_number").alias("BaseLicenseNumber"),
        *date_parts(pickup),
        duration_minutes(pickup, dropoff).alias("TripTimeInMinutes"),
        trip_type(F.col("SR_Flag") == SHARED_REQUEST_FLAG).alias("TripType"),
        *_process_month(cleaned),
        *carry,
    )


def label_feed(fact: DataFrame, label, column: str = "TaxiType") -> DataFrame:
    """Prepend a feed label (a constant, or a column such as ``BaseType``)."""
    value = label if not isinstance(label, str) else F.lit(label)
    return fact.select(value.alias(column), *fact.columns)
