"""How many cars are needed at once, and how many trips could have shared one."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.trips import SOLO_TRIP, hour_start
from meterline.months import parse_months
from meterline.operators.reports import MERGED_COLUMNS
from meterline.plans.facts import LANDED_MONTHS, labelled_facts
from meterline.plans.marts import TIMED_FEEDS

HOUR_MICROS = 3_600_000_000
#: Trips that begin at most this long apart could have shared a car.
SHARING_MICROS = 300_000_000


def micros(time: str) -> Column:
    """Microseconds from 1970 to a zone-free time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def running_trips(trips: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    """``peak_trips`` and ``mean_trips`` under way in each clock hour of ``[start, end)``, for each of ``keys``.

    ``trips`` has ``keys``, ``PickupTime`` and ``DropTime``. A trip only adds one
    where it begins and takes one away where it ends. Summed per hour, these changes
    give the trips that each hour begins with; within an hour they are then added up
    in order of time. So long trips cost no more than short ones, and no task holds
    more than the changes of an hour. Hours without trips are there, with 0.
    """
    real = trips.where(F.col("DropTime") > F.col("PickupTime"))
    ends = (("PickupTime", 1), ("DropTime", -1))
    changes = F.array(*(F.struct(F.col(name).alias("time"), F.lit(change).alias("change")) for name, change in ends))
    instants = real.select(*keys, F.inline(changes)).groupBy(*keys, "time").agg(F.sum("change").alias("change"))
    placed = instants.withColumn("hour_start", hour_start("time")).withColumn("micros", micros("time") - micros("hour_start"))

    hours = F.explode(F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    grid = trips.select(*keys).distinct().select(*keys, hours)
    per_hour = placed.groupBy(*keys, "hour_start").agg(
        F.sum("change").alias("change"), F.sum(F.col("change") * (HOUR_MICROS - F.col("micros"))).alias("area"), F.min("micros").alias("first")
    )
    hour = Window.partitionBy(*keys, "hour_start").orderBy("micros")
    highest = placed.withColumn("running", F.sum("change").over(hour)).groupBy(*keys, "hour_start").agg(F.max("running").alias("highest"))
    every = grid.join(per_hour.join(highest, [*keys, "hour_start"]), [*keys, "hour_start"], "full")  # also hours outside the span
    before = Window.partitionBy(*keys).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    begun = every.withColumn("begun", F.coalesce(F.sum("change").over(before), F.lit(0)))
    # What an hour begins with counts unless it changes in its first instant.
    peak = F.greatest(F.when(F.coalesce("first", F.lit(1)) > 0, F.col("begun")), F.col("begun") + F.col("highest"))
    area = F.col("begun") * HOUR_MICROS + F.coalesce("area", F.lit(0))
    return begun.where((F.col("hour_start") >= start) & (F.col("hour_start") < end)).select(
        *keys, "hour_start", peak.alias("peak_trips"), (area / F.lit(float(HOUR_MICROS))).alias("mean_trips")
    )


def trips_under_way(spark: SparkSession, tables_dir, months=LANDED_MONTHS) -> DataFrame:
    """The most and the mean number of trips that run at the same time, per feed and hour of some months."""
    months = parse_months(months)
    trips = labelled_facts(spark, tables_dir, months, columns=["PickupTime", "DropTime"])
    return running_trips(trips, ["TaxiType"], min(months).start(), max(months).end())


def shareable_pairs(trips: DataFrame, route: list[str], time: str, within: int = SHARING_MICROS) -> DataFrame:
    """Trips per route, and the most pairs of them that begin at most ``within`` microseconds apart.

    Trips of a route that follow each other closely form a chain, and a chain of n
    trips gives n / 2 pairs, rounded down. Trips that begin in the same slot of time,
    no longer than ``within``, always share a chain. So they are first added up per
    slot, and a busy route has no more rows to put in order than the time has slots.
    Trips without a time or a part of their route are left out.
    """
    known = reduce(and_, (F.col(name).isNotNull() for name in [*route, time]))
    timed = trips.where(known).select(*route, micros(time).alias("micros"))
    slot = F.col("micros") - F.pmod("micros", F.lit(within + 1))
    slots = timed.groupBy(*route, slot.alias("slot")).agg(
        F.min("micros").alias("first"), F.max("micros").alias("last"), F.count("*").alias("trips")
    )
    in_order = Window.partitionBy(*route).orderBy("first")
    earlier = F.sum("trips").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("trips").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    gap = F.col("first") - F.lag("last").over(in_order)
    placed = slots.select(*route, "first", gap.alias("gap"), F.coalesce(earlier, F.lit(0)).alias("earlier"), total.alias("total"))
    # A chain has the trips from its first slot to the first slot of the next chain.
    begins = placed.where(F.col("gap").isNull() | (F.col("gap") > within))
    chains = begins.select(*route, (F.coalesce(F.lead("earlier").over(in_order), "total") - F.col("earlier")).alias("trips"))
    return chains.groupBy(*route).agg(F.sum("trips").alias("solo_trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shareable_pairs"))


def shareable_solo_trips(spark: SparkSession, tables_dir, months=LANDED_MONTHS) -> DataFrame:
    """Solo trips per route, and how many pairs of them could have shared a car."""
    merged = labelled_facts(spark, tables_dir, months, TIMED_FEEDS, columns=MERGED_COLUMNS[1:]).distinct()
    return shareable_pairs(merged.where(F.col("TripType") == SOLO_TRIP), ["PickupLocationId", "DropLocationId"], "PickupTime")
