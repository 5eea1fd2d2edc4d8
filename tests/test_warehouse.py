"""Warehouse loads: month replacement, restarts, appends from a fresh session, registration."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from meterline.feeds import GREEN, YELLOW
from meterline.plans import exports, loads, reports
from meterline.plans.facts import feed_fact
from meterline.schemas import METERED_FACT_COLUMNS
from meterline.warehouse import Warehouse


def _warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), f"wh_{uuid.uuid4().hex[:8]}").create()


def _counts(wh, table):
    return {r.ProcessMonth: r.n for r in wh.table(table).groupBy("ProcessMonth").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_month_replacement_is_idempotent_and_keeps_other_months(spark, small_tables, tmp_path):
    wh = _warehouse(spark, tmp_path)
    jan = loads.yellow_fact_load(spark, small_tables, "2024-01", wh).count()
    feb = loads.yellow_fact_load(spark, small_tables, "2024-02", wh).count()
    loads.yellow_fact_load(spark, small_tables, "2024-02", wh)
    assert _counts(wh, "FactYellowTaxiTripData") == {202401: jan, 202402: feb}
    assert feb == feed_fact(spark, small_tables, YELLOW, "2024-02").count()
    view = spark.table("global_temp.FactYellowTaxiTripData")
    assert "ProcessMonth" not in view.columns and view.count() == feb


def test_interrupted_reload_converges(spark, small_tables, tmp_path):
    wh = _warehouse(spark, tmp_path)
    loads.run_monthly_load(spark, small_tables, "2024-01", wh)
    loads.run_monthly_load(spark, small_tables, "2024-02", wh)
    clean = {t: _counts(wh, t) for t in loads.FACT_TABLES}
    for stop in (1, 5, 6):
        with pytest.raises(loads.LoadInterrupted):
            loads.run_monthly_load(spark, small_tables, "2024-02", wh, stop_after=stop)
        loads.run_monthly_load(spark, small_tables, "2024-02", wh)
        assert {t: _counts(wh, t) for t in loads.FACT_TABLES} == clean
    report = {r.table_name: r.rows for r in loads.stored_rows(wh, "2024-02").collect()}
    assert report["FactFhvTaxiTripData"] == clean["FactFhvTaxiTripData"][202402]


def test_invalid_month_refused_before_writing(spark, small_tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "never"), f"wh_{uuid.uuid4().hex[:8]}")
    with pytest.raises(ValueError):
        loads.monthly_warehouse_load(spark, small_tables, "2024-13", wh)
    assert not spark.catalog.databaseExists(wh.database)


def test_schema_report_matches_layout(spark, small_tables, tmp_path):
    wh = _warehouse(spark, tmp_path)
    loads.run_monthly_load(spark, small_tables, "2024-02", wh)
    rows = loads.schema_report(wh).collect()
    fact = [(r.column_name, r.data_type) for r in rows if r.table_name == "FactYellowTaxiTripData"]
    assert fact == METERED_FACT_COLUMNS + [("ProcessMonth", "int")]


def test_append_from_new_session_keeps_stored_month(spark, small_tables, tmp_path):
    rows = {r.ProcessMonth: r.rows for r in exports.external_append_new_session(spark, small_tables, folder=str(tmp_path / "x")).collect()}
    assert rows == {
        202401: feed_fact(spark, small_tables, YELLOW, "2024-01").count(),
        202402: feed_fact(spark, small_tables, YELLOW, "2024-02").count(),
    }


def test_table_lifecycle(spark, small_tables, tmp_path):
    rows = {r.table_kind: r for r in exports.table_lifecycle(spark, small_tables, folder=str(tmp_path / "life")).collect()}
    assert rows["MANAGED"].files_left is False and rows["MANAGED"].rows_after_reregister is None
    assert rows["EXTERNAL"].files_left is True and rows["EXTERNAL"].rows_after_reregister == rows["EXTERNAL"].rows
    assert {r.provider for r in rows.values()} == {"parquet"}


def test_single_file_export_round_trip(spark, small_tables, tmp_path):
    folder = tmp_path / "export"
    back = exports.green_fact_csv_export(spark, small_tables, folder=str(folder))
    written = [p for p in folder.rglob("part-*") if p.name.endswith(".csv")]
    assert len(written) == 1
    assert written[0].read_text().splitlines()[0].split(",")[:3] == ["VendorID", "PassengerCount", "TripDistance"]
    fact = feed_fact(spark, small_tables, GREEN, "2024-02").drop("ProcessMonth")
    tenths = F.date_format("PickupTime", "yyyy-MM-dd HH:mm:ss.S").alias("t")
    assert back.count() == fact.count()
    assert back.select(tenths).exceptAll(fact.select(tenths)).count() == 0
    assert back.drop("PickupTime", "DropTime").exceptAll(fact.drop("PickupTime", "DropTime")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, reports.shared_trips_by_borough(spark, small_tables).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, reports.shared_trips_by_borough(spark, small_tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_cleaning_summary_agrees_with_monthly_audits(spark, small_tables):
    from meterline.feeds import FHV
    from meterline.plans import quality

    summary = {(r.feed, r.ProcessMonth): r for r in quality.cleaning_summary_by_month(spark, small_tables).collect()}
    assert len(summary) == 9
    for month in ("2024-01", "2024-02", "2024-03"):
        key = int(month.replace("-", ""))
        audit = {r.step: r for r in quality.yellow_cleaning_audit(spark, small_tables, month).collect()}
        row = summary[("Yellow", key)]
        assert (row.raw_rows, row.positive_rows, row.located_rows, row.fact_rows, row.in_window_rows) == (
            audit["positive"].rows_before, audit["positive"].rows_after, audit["located"].rows_after,
            audit["deduplicated"].rows_after, audit["in_window"].rows_after,
        )
        assert row.fact_rows == feed_fact(spark, small_tables, YELLOW, month).count()
        fhv = summary[("FHV", key)]
        assert fhv.fact_rows == feed_fact(spark, small_tables, FHV, month).count() and fhv.positive_rows == fhv.raw_rows


def test_reports_from_stored_months_equal_reports_from_landed_rows(spark, small_tables, tmp_path):
    import contextlib
    import io

    wh = _warehouse(spark, tmp_path)
    for month in ("2024-01", "2024-02", "2024-03"):
        loads.run_monthly_load(spark, small_tables, month, wh)
    jobs = [
        reports.shared_trips_by_borough,
        reports.trip_time_by_base,
        reports.merged_metered_trips,
        reports.trip_counts_by_day,
        reports.borough_flow_matrix,
        reports.top_pickup_zones_per_borough,
        reports.revenue_by_payment_type,
        reports.unknown_zone_trips,
        reports.bases_without_trips,
        reports.unmatched_fhv_bases,
        reports.shared_trip_share_by_month,
        reports.vendor_monthly_summary,
        reports.base_monthly_activity,
    ]
    for job in jobs:
        stored = sorted(map(tuple, job(spark, wh).collect()), key=repr)
        landed = sorted(map(tuple, job(spark, small_tables).collect()), key=repr)
        assert stored == landed, job.__name__
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.shared_trips_by_borough(spark, wh).explain("formatted")
    plan = out.getvalue()
    assert "yellow_trips.parquet" not in plan and "fhv_trips.parquet" not in plan
    assert "PartitionFilters: [isnotnull(ProcessMonth" in plan


def test_command_line_load_and_report(spark, small_tables, tmp_path):
    import uuid as _uuid

    from meterline.__main__ import main

    database = f"cli_{_uuid.uuid4().hex[:8]}"
    assert main(["load", "--tables", small_tables, "--warehouse", str(tmp_path / "wh"), "--database", database, "--month", "2024-02"]) == 0
    out = str(tmp_path / "report")
    args = ["report", "shared_trips_by_borough", "--tables", small_tables, "--warehouse", str(tmp_path / "wh"), "--database", database, "--out", out]
    assert main(args) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    expected = sorted(map(tuple, reports.shared_trips_by_borough(spark, small_tables).collect()), key=repr)
    assert written == expected


def test_load_audit_observed_while_writing_equals_one_pass_counts(spark, small_tables, tmp_path):
    from meterline.plans import quality

    audit = {r.table_name: r for r in loads.monthly_load_audit(spark, small_tables, "2024-02", _warehouse(spark, tmp_path)).collect()}
    summary = {r.feed: r for r in quality.cleaning_summary_by_month(spark, small_tables).where("ProcessMonth = 202402").collect()}
    for table, feed in (("FactYellowTaxiTripData", "Yellow"), ("FactGreenTaxiTripData", "Green"), ("FactFhvTaxiTripData", "FHV")):
        a, s = audit[table], summary[feed]
        assert (a.raw_rows, a.positive_rows, a.located_rows, a.fact_rows, a.in_window_rows) == (
            s.raw_rows, s.positive_rows, s.located_rows, s.fact_rows, s.in_window_rows
        )


def _failing(df):
    """The rows of ``df``, whose computation fails part-way."""
    return df.withColumn(df.columns[0], F.when(F.monotonically_increasing_id() >= 0, F.raise_error(F.lit("stopped"))).otherwise(df[0]))


def test_a_failed_write_leaves_the_stored_rows(spark, small_tables, tmp_path):
    wh = _warehouse(spark, tmp_path)
    loads.green_fact_load(spark, small_tables, "2024-02", wh)
    zones = loads.zone_dimension_load(spark, small_tables, wh).count()
    before = sorted(map(str, wh.fact_month(GREEN.fact_table, "2024-02").collect()))
    fact = feed_fact(spark, small_tables, GREEN, "2024-02")
    with pytest.raises(Exception, match="stopped"):
        wh.replace_fact_month(_failing(fact), GREEN.fact_table, METERED_FACT_COLUMNS + [("ProcessMonth", "int")], "2024-02")
    with pytest.raises(Exception, match="stopped"):
        wh.replace_dimension(_failing(wh.table("DimTaxiZones")), "DimTaxiZones")
    assert sorted(map(str, wh.fact_month(GREEN.fact_table, "2024-02").collect())) == before
    assert spark.table(f"global_temp.{GREEN.fact_table}").count() == len(before)
    assert wh.table("DimTaxiZones").count() == spark.table("global_temp.DimTaxiZones").count() == zones
    wh.replace_fact_month(fact.limit(0), GREEN.fact_table, METERED_FACT_COLUMNS + [("ProcessMonth", "int")], "2024-02")
    assert wh.fact_month(GREEN.fact_table, "2024-02").count() == 0


def test_locations_compare_by_full_address(spark, small_tables, tmp_path):
    database = f"wh_{uuid.uuid4().hex[:8]}"
    plain = Warehouse(spark, str(tmp_path / "wh"), database).create()
    loads.zone_dimension_load(spark, small_tables, plain)
    loads.zone_dimension_load(spark, small_tables, Warehouse(spark, f"file://{tmp_path}/wh/", database))
    with pytest.raises(ValueError, match="registered"):
        loads.zone_dimension_load(spark, small_tables, Warehouse(spark, str(tmp_path / "other"), database))


def test_cleaning_summary_finds_its_months(spark, small_tables, tmp_path):
    from meterline.feeds import FEEDS
    from meterline.plans import quality

    for feed in FEEDS:
        rows = spark.read.parquet(f"{small_tables}/{feed.table}.parquet")
        april = rows.where(F.col("source_file").contains("2024-03")).withColumn(
            "source_file", F.replace("source_file", F.lit("2024-03"), F.lit("2024-04"))
        )
        rows.unionByName(april).write.parquet(str(tmp_path / f"{feed.table}.parquet"))
    months = {row.ProcessMonth for row in quality.cleaning_summary_by_month(spark, str(tmp_path)).collect()}
    assert months == {202401, 202402, 202403, 202404}
