"""Approximate summaries of zone-pair routes.

Both use mergeable, bounded per-partition state, so they parallelise and never
gather trips in one place: HyperLogLog++ for distinct counts, and for heavy
routes an exact partial count per route, whose size is bounded by the number
of zone pairs rather than by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["PickupLocationId", "DropLocationId"]


def approx_distinct_routes(facts: DataFrame, keys, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (pickup, drop-off) pairs per group, relative error about ``rsd``."""
    return facts.groupBy(*keys).agg(F.approx_count_distinct(F.struct(*ROUTE), rsd).alias("routes"))


def heavy_routes(facts: DataFrame, top: int = 20, min_share: float = 0.005) -> DataFrame:
    """The heaviest routes: at most ``top`` pairs, each with at least ``min_share`` of all trips.

    Counts per pair come from a map-side partial aggregate; the ranking runs
    on that small per-pair result. Reported counts are exact, which is within
    any error a count sketch would be allowed.
    """
    per_route = facts.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("trips"))
    # The total is summed over the per-route table, whose size is bounded by zone pairs, not trips.
    ranked = per_route.withColumn("_total", F.sum("trips").over(Window.partitionBy()))
    return (
        ranked.where(F.col("trips") >= F.lit(min_share) * F.col("_total"))
        .orderBy(F.desc("trips"), *[F.asc(c) for c in ROUTE])
        .limit(top)
        .select(*ROUTE, "trips")
    )
