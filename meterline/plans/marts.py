"""Tables that analysts and planners use: wide trips, net revenue trips and demand forecasts."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, GREEN, YELLOW
from meterline.functions.trips import hour_start
from meterline.months import Month
from meterline.operators.joins import broadcast_if_small, skew_safe_join
from meterline.plans.facts import (
    DEFAULT_MONTH,
    LANDED_MONTHS,
    bases_dimension,
    feed_fact,
    labelled_facts,
    payment_types_dimension,
    zones_dimension,
)
from meterline.plans.loads import scratch_warehouse
from meterline.schemas import TRIP_DETAIL_COLUMNS
from meterline.warehouse import Warehouse
from meterline.workspace import stored

#: The same feeds, from the tables whose amounts and times behave like real ones.
TIMED_FEEDS = (replace(YELLOW, table="timed_yellow_trips"), replace(GREEN, table="timed_green_trips"))

_NET_COLUMNS = [
    "TaxiType",
    "ProcessMonth",
    "VendorID",
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "PassengerCount",
    "TripDistance",
]


def least_row_per_key(rows: DataFrame, key: str, by: list[str]) -> DataFrame:
    """One row of each key: the least by the columns ``by``, nulls last."""
    order = Window.partitionBy(key).orderBy(*(F.asc_nulls_last(name) for name in by))
    return rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def trip_details(spark: SparkSession, source, months=DEFAULT_MONTH) -> DataFrame:
    """Every trip of some months with the names of its zones, payment type and base, and its ``ProcessMonth``.

    Names come from exact key matches and are null without one. A key that a
    dimension lists several times takes all names from one of its rows, so there
    is exactly one row per trip.
    """
    facts = [feed_fact(spark, source, feed, months).withColumn("TaxiType", F.lit(feed.label)) for feed in FEEDS]
    trips = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)

    zones = least_row_per_key(zones_dimension(spark, source).select("LocationID", "Borough", "Zone"), "LocationID", ["Borough", "Zone"])
    for side in ("Pickup", "Drop"):
        named = zones.toDF(f"{side}LocationId", f"{side}Borough", f"{side}Zone")
        trips = skew_safe_join(trips, named, [f"{side}LocationId"], "left")
    payments = payment_types_dimension(spark, source).toDF("PaymentType", "PaymentTypeName")
    trips = skew_safe_join(trips, least_row_per_key(payments, "PaymentType", ["PaymentTypeName"]), ["PaymentType"], "left")
    bases = bases_dimension(spark, source).select("BaseLicenseNumber", "EntityName", "BaseType")
    trips = skew_safe_join(
        trips, least_row_per_key(bases, "BaseLicenseNumber", ["EntityName", "BaseType"]), ["BaseLicenseNumber"], "left"
    )
    return trips.select(*(F.col(name).cast(kind).alias(name) for name, kind in TRIP_DETAIL_COLUMNS), "ProcessMonth")


def trip_detail_mart(spark: SparkSession, tables_dir, month=DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Store a month of ``TripDetails`` beside the months it already has, and return that month."""
    wh = (warehouse or scratch_warehouse(spark, "trip_detail_mart")).create()
    wh.replace_fact_month(trip_details(spark, tables_dir, month), "TripDetails", [*TRIP_DETAIL_COLUMNS, ("ProcessMonth", "int")], month)
    return wh.fact_month("TripDetails", month).drop("ProcessMonth")


def cancel_reversals(facts: DataFrame) -> DataFrame:
    """Remove each negative amount together with one equal charge that it reverses.

    Equal trips are counted by sign in one aggregation with a partial step; the
    surplus of either sign is what remains. Zero and null amounts reverse nothing.
    """
    amount = F.col("TotalAmount")
    signed = facts.groupBy(*_NET_COLUMNS, F.abs(amount).alias("_size")).agg(
        F.count_if(amount < 0).alias("_reversals"), F.count("*").alias("_rows")
    )
    surplus = F.col("_rows") - 2 * F.col("_reversals")
    left = signed.withColumn("_left", surplus).where(F.col("_left") != 0)
    repeated = left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_left"))))
    return repeated.select(*_NET_COLUMNS, F.when(F.col("_left") < 0, -F.col("_size")).otherwise(F.col("_size")).alias("TotalAmount"))


def net_metered_trips(spark: SparkSession, tables_dir, months=LANDED_MONTHS) -> DataFrame:
    """Metered trips that count as revenue: reversed charges are gone, with their reversals."""
    facts = labelled_facts(spark, tables_dir, months, TIMED_FEEDS, columns=[*_NET_COLUMNS[1:], "TotalAmount"])
    return cancel_reversals(facts)


def hourly_forecast(counts: DataFrame, month: Month, history_start: Month) -> DataFrame:
    """``(LocationID, hour, weekday, predicted_trips)`` from ``(LocationID, pickup_hour, trips)`` before ``month``.

    A zone's mean pickups in an hour of the day, over all days of the history,
    scaled by how busy that weekday is over all zones.
    """
    past = counts.where((F.col("pickup_hour") >= history_start.start()) & (F.col("pickup_hour") < month.start()))
    days = F.datediff(month.start(), history_start.start())
    means = past.groupBy("LocationID", F.hour("pickup_hour").alias("hour")).agg((F.sum("trips") / days).alias("mean"))
    per_day = past.groupBy(F.to_date("pickup_hour").alias("day")).agg(F.sum("trips").alias("trips"))
    busy = per_day.groupBy(F.weekday("day").alias("weekday")).agg(F.avg("trips").alias("trips"))  # seven rows at most
    average = F.avg("trips").over(Window.partitionBy())
    factors = busy.select("weekday", (F.col("trips") / average).alias("busy"))
    scaled = means.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))).join(F.broadcast(factors), "weekday")
    return scaled.select("LocationID", "hour", "weekday", (F.col("mean") * F.col("busy")).alias("predicted_trips"))


def zone_demand_forecast(spark: SparkSession, tables_dir, month="2024-03", months=LANDED_MONTHS) -> DataFrame:
    """Forecast and actual pickups for every zone and hour of a month, from the months before it.

    The trips are read once, to store their counts per zone and hour; all else comes from those.
    """
    month, first = Month.parse(month), Month.parse(months[0])
    facts = labelled_facts(spark, tables_dir, months, columns=["PickupLocationId", "PickupTime"])
    hourly = facts.groupBy(F.col("PickupLocationId").alias("LocationID"), hour_start("PickupTime").alias("pickup_hour"))
    counts = stored(hourly.agg(F.count("*").alias("trips")), "zone_demand_counts")
    hours = F.sequence(month.start(), month.end() - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = zones_dimension(spark, tables_dir).select("LocationID").distinct().withColumn("pickup_hour", F.explode(hours))
    actual = counts.where((F.col("pickup_hour") >= month.start()) & (F.col("pickup_hour") < month.end()))
    keyed = grid.withColumns({"hour": F.hour("pickup_hour"), "weekday": F.weekday("pickup_hour")})
    forecast = broadcast_if_small(hourly_forecast(counts, month, first))
    return (
        keyed.join(forecast, ["LocationID", "hour", "weekday"], "left")
        .join(actual, ["LocationID", "pickup_hour"], "left")
        .select(
            "LocationID",
            "pickup_hour",
            F.coalesce("trips", F.lit(0)).alias("trips"),
            F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips"),
        )
    )
