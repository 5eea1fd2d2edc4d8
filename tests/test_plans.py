"""Physical plan checks: pushdown, pruning, broadcast of dimensions, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from meterline.operators import joins
from meterline.feeds import FHV, YELLOW
from meterline.plans import reports
from meterline.plans.facts import enriched_fhv, feed_fact


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_selection_reaches_the_scan(spark, tables):
    plan = _plan(feed_fact(spark, tables, YELLOW, "2024-02"))
    assert "PushedFilters" in plan and "StringStartsWith(source_file,yellow_tripdata_2024-02)" in plan
    assert "GreaterThan(passenger_count,0)" in plan


def test_fact_plan_is_jvm_only(spark, tables):
    for df in (feed_fact(spark, tables, YELLOW), feed_fact(spark, tables, FHV), reports.shared_trips_by_borough(spark, tables)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bases_are_broadcast(spark, tables):
    assert "BroadcastHashJoin" in _plan(enriched_fhv(spark, tables))


def test_report_prunes_columns(spark, tables):
    plan = _plan(reports.trip_counts_by_day(spark, tables))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("source_file" in line for line in schemas)
    shares = _plan(reports.hourly_pickups_by_zone(spark, tables))
    assert "HashAggregate" in shares


def test_stored_month_read_prunes_partitions(spark, small_tables, tmp_path):
    import uuid

    from meterline.plans import loads
    from meterline.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"), f"wh_{uuid.uuid4().hex[:8]}").create()
    for month in ("2024-01", "2024-02"):
        loads.yellow_fact_load(spark, small_tables, month, wh)
    plan = _plan(wh.fact_month("FactYellowTaxiTripData", "2024-02"))
    assert "PartitionFilters" in plan and "(ProcessMonth#" in plan and "= 202402)" in plan
    scans = [line for line in plan.splitlines() if line.startswith("Location:")]
    assert scans and all("ProcessMonth=202402" in line and "ProcessMonth=202401" not in line for line in scans)


def test_skewed_enrichment_is_exact_on_every_path(spark):
    from pyspark.sql import functions as F

    from meterline.operators.joins import enrich_fhv, salted_join

    # Made-up trips: one licence carries a third of them, another is listed twice in the bases.
    rows = [("HOT", i % 7) for i in range(900)] + [(f"B{i % 40}", i % 5) for i in range(1800)] + [("DUP", 1)] * 30
    fact = spark.createDataFrame(rows, "BaseLicenseNumber string, PickupLocationId int").select(
        "BaseLicenseNumber",
        F.lit(None).cast("timestamp_ntz").alias("PickupTime"),
        F.lit(None).cast("timestamp_ntz").alias("DropTime"),
        "PickupLocationId",
        F.lit(1).alias("DropLocationId"),
        F.lit(2024).alias("TripYear"),
        F.lit(2).alias("TripMonth"),
        F.lit(1).alias("TripDay"),
        F.lit(1.0).alias("TripTimeInMinutes"),
        F.lit("SoloTrip").alias("TripType"),
    )
    names = ["HOT", "DUP", "DUP"] + [f"B{i}" for i in range(40)]
    bases = spark.createDataFrame([(n, "Livery", None, None, "City", None, None) for n in names],
        "BaseLicenseNumber string, BaseType string, AddressBuilding string, AddressStreet string, AddressCity string, AddressState string, AddressPostCode string")
    broadcast = enrich_fhv(fact, bases)
    before = spark.conf.get("spark.sql.adaptive.skewJoin.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
        salted = enrich_fhv(fact, bases, max_rows=0)
        assert "_salt" in _plan(salted)
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", before)
    plain = enrich_fhv(fact, bases, max_rows=0)
    assert broadcast.count() == 900 + 1800 + 60
    for other in (salted, plain):
        assert broadcast.exceptAll(other).count() == 0 and other.exceptAll(broadcast).count() == 0
    left = salted_join(fact.select("BaseLicenseNumber"), bases.select("BaseLicenseNumber").limit(1), ["BaseLicenseNumber"], "left")
    assert left.count() == fact.count()


def test_only_hot_keys_are_spread_and_repeated(spark):
    # Half the trips belong to one base, a tenth to none.
    rows = [("hot" if i % 2 else None if i % 10 == 0 else f"b{i}", i) for i in range(2000)]
    trips = spark.createDataFrame(rows, "base string, trip int")
    bases = spark.createDataFrame([(f"b{i}", i) for i in range(2000)] + [("hot", -1), ("hot", -2), (None, -3)], "base string, number int")
    assert {row["base"]: row["rows"] for row in joins.hot_keys(trips, ["base"]).collect()} == {"hot": 1000, None: 200}
    for how in ("inner", "left"):
        joined, plain = joins.salted_join(trips, bases, ["base"], how), trips.join(bases, ["base"], how)
        assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
