"""The cross-feed reports as pure DataFrame transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.trips import SHARED_TRIP
from meterline.months import Month

MERGED_COLUMNS = [
    "TaxiType",
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "TripTimeInMinutes",
    "TripType",
]


def shared_trips_by_borough(zones: DataFrame, green: DataFrame, yellow: DataFrame, enriched: DataFrame) -> DataFrame:
    """Shared trips per pickup borough and taxi type, keeping zones without shared trips.

    Semantics are those of ``zones LEFT JOIN trips ... GROUP BY Borough, TaxiType``
    with ``COUNT(*)``: a zone with no shared pickup yields one row with a null
    TaxiType, and for-hire trips are labelled with their base type (possibly
    null). The plan aggregates first: shared trips are counted per
    ``(PickupLocationId, TaxiType)`` with a map-side partial count, the small
    result is joined to the zones, and ``coalesce(n, 1)`` keeps the one row an
    unmatched zone contributes. No trip row is shuffled on the few-valued
    borough key.
    """
    per_zone = shared_pickups(green, yellow, enriched).groupBy("PickupLocationId", "TaxiType").agg(
        F.count(F.lit(1)).alias("n")
    )
    return shared_trips_by_borough_from_counts(zones, per_zone)


def shared_pickups(green: DataFrame, yellow: DataFrame, enriched: DataFrame) -> DataFrame:
    """``(TaxiType, PickupLocationId)`` of every shared trip of the three feeds, repeats kept."""
    shared = F.col("TripType") == SHARED_TRIP
    return (
        green.where(shared).select(F.lit("Green").alias("TaxiType"), "PickupLocationId")
        .unionByName(yellow.where(shared).select(F.lit("Yellow").alias("TaxiType"), "PickupLocationId"))
        .unionByName(enriched.where(shared).select(F.col("BaseType").alias("TaxiType"), "PickupLocationId"))
    )


def shared_trips_by_borough_from_counts(zones: DataFrame, per_zone: DataFrame) -> DataFrame:
    """Finish the report from shared-trip counts ``(PickupLocationId, TaxiType, n)``.

    Every zone row is kept: one with no counted pickup contributes 1 under a
    null TaxiType, as ``COUNT(*)`` over a left join would.
    """
    joined = zones.select("LocationID", "Borough").join(
        per_zone, F.col("LocationID") == F.col("PickupLocationId"), "left"
    )
    return (
        joined.groupBy("Borough", "TaxiType")
        .agg(F.sum(F.coalesce(F.col("n"), F.lit(1))).cast("bigint").alias("TotalSharedTrips"))
        .orderBy(F.asc_nulls_first("Borough"), F.asc_nulls_first("TaxiType"))
    )


def trip_time_by_base(enriched: DataFrame, month: Month | None = None) -> DataFrame:
    """Total trip minutes per base city and base type, ordered by both (nulls first).

    With ``month`` the trips are first limited to the month window: pickup at or
    after its first instant and drop-off before the next month's (null fails).
    """
    rows = enriched
    if month is not None:
        rows = rows.where((F.col("PickupTime") >= month.start()) & (F.col("DropTime") < month.end()))
    return (
        rows.groupBy("AddressCity", "BaseType")
        .agg(F.sum("TripTimeInMinutes").cast("double").alias("TotalTripTime"))
        .orderBy(F.asc_nulls_first("AddressCity"), F.asc_nulls_first("BaseType"))
    )


def merged_trip_rows(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow facts on the seven shared columns, labelled, repeats kept."""
    cols = MERGED_COLUMNS[1:]
    return green.select(F.lit("Green").alias("TaxiType"), *cols).unionByName(
        yellow.select(F.lit("Yellow").alias("TaxiType"), *cols)
    )


def merged_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Distinct union of the two metered facts on the seven shared columns (nulls equal)."""
    return merged_trip_rows(green, yellow).distinct()


def trips_for_base(enriched: DataFrame, license_number: str, n: int = 10) -> DataFrame:
    """Up to ``n`` enriched trips of one base (exact, case-sensitive licence)."""
    return enriched.where(F.col("BaseLicenseNumber") == F.lit(license_number)).limit(n)


def trips_for_base_sql(spark: SparkSession, view: str, license_number: str, n: int = 10) -> DataFrame:
    """The same question phrased in SQL over a named view, with bound parameters."""
    return spark.sql(
        f"SELECT * FROM {view} WHERE BaseLicenseNumber = :licence LIMIT {int(n)}",
        args={"licence": license_number},
    )
