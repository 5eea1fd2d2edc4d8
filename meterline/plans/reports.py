"""Report jobs over one or more landed months.

Each job reads the landed tables of a tables folder, builds the facts it needs
in the same plan, and returns the report. All aggregations are built-in
Spark aggregates with map-side partial aggregation, so hot keys (a pickup zone
or base with a large share of trips) are pre-aggregated before any shuffle;
dimensions are joined after aggregation or through a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.feeds import FHV, GREEN, METERED_FEEDS, YELLOW
from meterline.functions.trips import SHARED_TRIP, exact_mean, exact_sum
from meterline.months import Month
from meterline.operators import reports as R
from meterline.operators import sketches
from meterline.operators.conform import label_feed
from meterline.operators.joins import broadcast_if_small, skew_safe_join, zone_boroughs
from meterline.operators.profiling import describe_all, describe_columns
from meterline.plans.facts import (
    DEFAULT_MONTH,
    LANDED_MONTHS,
    bases_dimension,
    enriched_fhv,
    feed_fact,
    labelled_facts,
    payment_types_dimension,
    rate_codes_dimension,
    zones_dimension,
)
from meterline.sources.tables import landed_month



def _shared() -> F.Column:
    return F.col("TripType") == SHARED_TRIP


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --- the core cross-feed reports -------------------------------------------------------------


def shared_trips_by_borough(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Shared trips by pickup borough and taxi type across the three feeds for one month."""
    zones = zones_dimension(spark, tables_dir)
    green = feed_fact(spark, tables_dir, GREEN, month)
    yellow = feed_fact(spark, tables_dir, YELLOW, month)
    enriched = enriched_fhv(spark, tables_dir, month)
    return R.shared_trips_by_borough(zones, green, yellow, enriched)


def trip_time_by_base(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Total for-hire trip minutes per base city and base type, month window applied."""
    return R.trip_time_by_base(enriched_fhv(spark, tables_dir, month), Month.parse(month))


def fhv_enriched_trips(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The 16-column enriched for-hire trips of one month, published as view ``FhvEnrichedTrips``."""
    enriched = enriched_fhv(spark, tables_dir, month).drop("ProcessMonth")
    enriched.createOrReplaceGlobalTempView("FhvEnrichedTrips")
    return enriched


def merged_metered_trips(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Distinct union of the green and yellow facts on seven shared columns."""
    return R.merged_trips(feed_fact(spark, tables_dir, GREEN, month), feed_fact(spark, tables_dir, YELLOW, month))


def trips_for_base(spark: SparkSession, tables_dir: str, license_number: str = "B50007", month=DEFAULT_MONTH, n: int = 10) -> DataFrame:
    """Up to ``n`` enriched trips of one dispatch base."""
    return R.trips_for_base(enriched_fhv(spark, tables_dir, month).drop("ProcessMonth"), license_number, n)


def merged_trip_overlap(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Per metered feed: rows of an all-rows union versus the distinct union."""
    rows = R.merged_trip_rows(feed_fact(spark, tables_dir, GREEN, month), feed_fact(spark, tables_dir, YELLOW, month))
    per_row = rows.groupBy(*R.MERGED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("TaxiType").agg(
        F.sum("n").cast("bigint").alias("all_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


# --- fact profiles ---------------------------------------------------------------------


def trip_duration_profile(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Counts of odd trip durations per feed for one month's facts."""
    facts = labelled_facts(spark, tables_dir, month, columns=["TripTimeInMinutes"])
    m = F.col("TripTimeInMinutes")
    return facts.groupBy("TaxiType").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(m.isNull()).alias("null_minutes"),
        _count_if(m < 0).alias("negative_minutes"),
        _count_if(m == 0).alias("zero_minutes"),
        _count_if(m > 1440).alias("over_day"),
        F.min(m).alias("min_minutes"),
        F.max(m).alias("max_minutes"),
    )


def trip_counts_by_day(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Daily trips, shared trips and trip minutes per feed."""
    facts = labelled_facts(spark, tables_dir, month, columns=["TripYear", "TripMonth", "TripDay", "TripType", "TripTimeInMinutes"])
    return facts.groupBy("TaxiType", "TripYear", "TripMonth", "TripDay").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(_shared()).alias("shared_trips"),
        F.sum("TripTimeInMinutes").alias("trip_minutes"),
    )


def trip_time_by_pickup_zone(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Trip count and mean trip minutes per feed and pickup zone."""
    facts = labelled_facts(spark, tables_dir, month, columns=["PickupLocationId", "TripTimeInMinutes"])
    return facts.groupBy("TaxiType", "PickupLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("TripTimeInMinutes").alias("mean_minutes"),
    )


def hourly_pickups_by_zone(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Trips per pickup zone and hour of day, in total and per feed."""
    facts = labelled_facts(spark, tables_dir, month, columns=["PickupLocationId", "PickupTime"])
    label = F.col("TaxiType")
    return facts.groupBy("PickupLocationId", F.hour("PickupTime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(label == YELLOW.label).alias("yellow_trips"),
        _count_if(label == GREEN.label).alias("green_trips"),
        _count_if(label == FHV.label).alias("fhv_trips"),
    )


def shared_trip_share_by_month(spark: SparkSession, tables_dir: str, months=LANDED_MONTHS) -> DataFrame:
    """Share of shared trips per feed and landed month."""
    facts = labelled_facts(spark, tables_dir, months, columns=["TripType", "ProcessMonth"])
    return (
        facts.groupBy("TaxiType", "ProcessMonth")
        .agg(F.count(F.lit(1)).alias("trips"), _count_if(_shared()).alias("shared_trips"))
        .withColumn("share", F.col("shared_trips") / F.col("trips"))
    )


def vendor_monthly_summary(spark: SparkSession, tables_dir: str, months=LANDED_MONTHS) -> DataFrame:
    """Trips, revenue and mean distance per metered feed, vendor and landed month."""
    parts = [
        label_feed(feed_fact(spark, tables_dir, feed, months).select("VendorID", "ProcessMonth", "TotalAmount", "TripDistance"), feed.label)
        for feed in METERED_FEEDS
    ]
    return (
        parts[0].unionByName(parts[1])
        .groupBy("TaxiType", "VendorID", "ProcessMonth")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("TotalAmount").alias("total_amount"),
            exact_mean("TripDistance").alias("mean_distance"),
        )
    )


def revenue_by_payment_type(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Trips and total amount per metered feed and payment type, flagging known types."""
    parts = [
        label_feed(feed_fact(spark, tables_dir, feed, month).select("PaymentType", "TotalAmount"), feed.label)
        for feed in METERED_FEEDS
    ]
    totals = parts[0].unionByName(parts[1]).groupBy("TaxiType", "PaymentType").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("TotalAmount").alias("total_amount")
    )
    known = payment_types_dimension(spark, tables_dir).select(F.col("PaymentTypeID").alias("_id")).distinct()
    return totals.join(broadcast_if_small(known.withColumn("_known", F.lit(True))), F.col("PaymentType") == F.col("_id"), "left").select(
        "TaxiType", "PaymentType", "trips", "total_amount", F.coalesce(F.col("_known"), F.lit(False)).alias("known")
    )


# --- zone reports ----------------------------------------------------------------------


def unknown_zone_trips(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Trips whose pickup or drop-off zone id has no row in the zone lookup, per feed, role and id."""
    facts = labelled_facts(spark, tables_dir, month, columns=["PickupLocationId", "DropLocationId"])
    per_pair = facts.groupBy("TaxiType", "PickupLocationId", "DropLocationId").agg(F.count(F.lit(1)).alias("n"))
    roles = per_pair.select(
        "TaxiType",
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PickupLocationId").alias("LocationID")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DropLocationId").alias("LocationID")),
            )
        ).alias("r"),
    ).select("TaxiType", "r.role", "r.LocationID", "n")
    per_id = roles.groupBy("TaxiType", "role", "LocationID").agg(F.sum("n").cast("bigint").alias("trips"))
    known = broadcast_if_small(zones_dimension(spark, tables_dir).select("LocationID").distinct())
    return per_id.join(known, "LocationID", "left_anti").select("TaxiType", "role", "LocationID", "trips")


def borough_flow_matrix(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Trips between pickup borough and drop-off borough per feed (null borough for unknown ids)."""
    facts = labelled_facts(spark, tables_dir, month, columns=["PickupLocationId", "DropLocationId"])
    per_pair = facts.groupBy("TaxiType", "PickupLocationId", "DropLocationId").agg(F.count(F.lit(1)).alias("n"))
    boroughs = broadcast_if_small(zone_boroughs(zones_dimension(spark, tables_dir)))
    pick = boroughs.select(F.col("LocationID").alias("_pid"), F.col("Borough").alias("pickup_borough"))
    drop = boroughs.select(F.col("LocationID").alias("_did"), F.col("Borough").alias("dropoff_borough"))
    flows = per_pair.join(pick, F.col("PickupLocationId") == F.col("_pid"), "left").join(
        drop, F.col("DropLocationId") == F.col("_did"), "left"
    )
    return flows.groupBy("TaxiType", "pickup_borough", "dropoff_borough").agg(F.sum("n").cast("bigint").alias("trips"))


def top_pickup_zones_per_borough(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, top: int = 5) -> DataFrame:
    """The ``top`` busiest pickup zones of each borough over all feeds (ties by id)."""
    facts = labelled_facts(spark, tables_dir, month, columns=["PickupLocationId"])
    per_zone = facts.groupBy("PickupLocationId").agg(F.count(F.lit(1)).alias("trips"))
    boroughs = zone_boroughs(zones_dimension(spark, tables_dir))
    ranked = per_zone.join(broadcast_if_small(boroughs), F.col("PickupLocationId") == F.col("LocationID"), "inner")
    order = Window.partitionBy("Borough").orderBy(F.desc("trips"), F.asc("LocationID"))
    return (
        ranked.select("Borough", "LocationID", "trips", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= top)
        .select("Borough", F.col("rank").cast("int"), "LocationID", "trips")
    )


def trip_time_quantiles_by_borough(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip minutes per pickup borough.

    ``percentile_approx`` keeps a mergeable sketch per borough, so the largest
    borough is summarised in parallel; rank error is at most ``n / accuracy``.
    """
    facts = labelled_facts(spark, tables_dir, month, columns=["PickupLocationId", "TripTimeInMinutes"]).where(
        F.col("TripTimeInMinutes").isNotNull()
    )
    boroughs = zone_boroughs(zones_dimension(spark, tables_dir)).withColumnRenamed("LocationID", "PickupLocationId")
    rows = skew_safe_join(facts, boroughs, ["PickupLocationId"], "inner")
    q = F.percentile_approx("TripTimeInMinutes", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Borough").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "Borough",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# --- base reports ----------------------------------------------------------------------


def base_monthly_activity(spark: SparkSession, tables_dir: str, months=LANDED_MONTHS) -> DataFrame:
    """Trips, shared trips and trip minutes per dispatch base and landed month (enriched rows)."""
    enriched = enriched_fhv(spark, tables_dir, months)
    return enriched.groupBy("BaseLicenseNumber", "ProcessMonth").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(_shared()).alias("shared_trips"),
        F.sum("TripTimeInMinutes").alias("trip_minutes"),
    )


def bases_without_trips(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Licences of the base dimension that no for-hire fact row of the month carries exactly."""
    used = feed_fact(spark, tables_dir, FHV, month).select("BaseLicenseNumber").distinct()
    licences = bases_dimension(spark, tables_dir).select("BaseLicenseNumber").distinct()
    return licences.join(used, "BaseLicenseNumber", "left_anti")


def _normalised_licence(c) -> F.Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_fhv_bases(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Fact licences with no exact dimension match, with trips and a trimmed/upper-cased near-match flag."""
    per_licence = feed_fact(spark, tables_dir, FHV, month).groupBy("BaseLicenseNumber").agg(F.count(F.lit(1)).alias("trips"))
    licences = bases_dimension(spark, tables_dir).select("BaseLicenseNumber").distinct()
    unmatched = per_licence.join(broadcast_if_small(licences), "BaseLicenseNumber", "left_anti")
    near = broadcast_if_small(
        licences.select(_normalised_licence(F.col("BaseLicenseNumber")).alias("_norm")).distinct().withColumn("_near", F.lit(True))
    )
    return unmatched.join(near, _normalised_licence(F.col("BaseLicenseNumber")) == F.col("_norm"), "left").select(
        "BaseLicenseNumber", "trips", F.coalesce(F.col("_near"), F.lit(False)).alias("near_match")
    )


def duplicate_base_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences listed more than once, with row count and number of distinct full rows."""
    bases = bases_dimension(spark, tables_dir)
    versions = bases.groupBy(*bases.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("BaseLicenseNumber")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def zone_dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids listed more than once, with their distinct zone names and borough count."""
    zones = zones_dimension(spark, tables_dir)
    return (
        zones.groupBy("LocationID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("Zone")).alias("zone_names"),
            F.countDistinct("Borough").alias("boroughs"),
        )
        .where(F.col("rows") > 1)
    )


# --- raw-month profiles ----------------------------------------------------------------


def rate_code_usage(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Raw trips per metered feed and landed rate code, flagging codes absent from the dimension."""
    parts = [
        landed_month(spark, tables_dir, feed, month).select(F.lit(feed.label).alias("feed"), F.col("RatecodeID").cast("int"))
        for feed in METERED_FEEDS
    ]
    usage = parts[0].unionByName(parts[1]).groupBy("feed", "RatecodeID").agg(F.count(F.lit(1)).alias("trips"))
    codes = rate_codes_dimension(spark, tables_dir).select(F.col("RateCodeID").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return usage.join(broadcast_if_small(codes.withColumn("_in", F.lit(True))), F.col("RatecodeID") == F.col("_id"), "left").select(
        "feed", "RatecodeID", "trips", F.coalesce(F.col("_in"), F.lit(False)).alias("in_dimension")
    )


def yellow_measure_summary(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """count, mean, stddev, min and max of passenger count and trip distance in a raw yellow month."""
    return describe_columns(landed_month(spark, tables_dir, YELLOW, month), ["passenger_count", "trip_distance"])


def fhv_column_summary(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """count, mean, stddev, min and max (as text) of every numeric and text column of a raw for-hire month."""
    raw = landed_month(spark, tables_dir, FHV, month)
    return describe_all(raw, ["PUlocationID", "DOlocationID", "SR_Flag"], ["Dispatching_base_number", "Dispatching_base_num"])


# --- sketches --------------------------------------------------------------------------


def approx_distinct_routes(spark: SparkSession, tables_dir: str, months=LANDED_MONTHS) -> DataFrame:
    """Estimated distinct (pickup, drop-off) zone pairs per feed and landed month."""
    facts = labelled_facts(spark, tables_dir, months, columns=["PickupLocationId", "DropLocationId", "ProcessMonth"])
    return sketches.approx_distinct_routes(facts, ["TaxiType", "ProcessMonth"])


def approx_top_routes(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH, top: int = 20) -> DataFrame:
    """The heaviest zone pairs of the yellow fact for one month, with their trip counts."""
    return sketches.heavy_routes(feed_fact(spark, tables_dir, YELLOW, month), top=top)
