"""Stored summaries against full recounts, also after one month is loaded again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset
from meterline.operators.joins import zone_boroughs
from meterline.plans import loads, summaries
from meterline.plans.duckdb_sql import SHARED_TRIPS_BY_BOROUGH_ALL_MONTHS_SQL
from meterline.plans.facts import LANDED_MONTHS, labelled_facts, zones_dimension


def test_every_run_of_months_equals_a_recount(spark, tables):
    warehouse = loads.scratch_warehouse(spark, "summaries")
    found = summaries.period_trip_summary(spark, tables, warehouse=warehouse)
    assert found.select("first_month", "last_month").distinct().count() == 6
    trips = labelled_facts(spark, warehouse, LANDED_MONTHS)  # as stored after the reload
    boroughs = zone_boroughs(zones_dimension(spark, tables))
    placed = trips.join(boroughs, F.col("LocationID") == F.col("PickupLocationId"), "left")
    for first, last in ((202401, 202403), (202402, 202402), (202402, 202403)):
        again = placed.where(F.col("ProcessMonth").between(first, last)).groupBy("Borough", "TaxiType").agg(
            F.count("*"), F.count_if(F.col("TripType") == "SharedTrip"), F.avg("TripTimeInMinutes"), F.stddev_samp("TripTimeInMinutes"),
            F.countDistinct("PickupLocationId", "DropLocationId"),
        )
        own = found.where((F.col("first_month") == first) & (F.col("last_month") == last)).drop("first_month", "last_month")
        rows, expected = ({tuple(row)[:2]: tuple(row)[2:] for row in df.collect()} for df in (own, again))
        assert rows.keys() == expected.keys()
        for key, row in rows.items():
            numbers = [[-1 if value is None else value for value in values[:4]] for values in (row, expected[key])]
            assert numbers[0] == pytest.approx(numbers[1], rel=1e-9)
            assert abs(row[4] - expected[key][4]) <= 0.05 * expected[key][4]


def test_a_reload_renews_only_its_month_and_trips_are_not_read(spark, small_tables):
    warehouse = loads.scratch_warehouse(spark, "summaries").create()
    for month in ("2024-01", "2024-02"):
        loads.store_facts(spark, small_tables, loads.Month.parse(month), warehouse)
        summaries.renew_trip_summary(spark, warehouse, month)
    files = set(warehouse.table(summaries.TRIP_SUMMARIES).inputFiles())
    summaries.renew_trip_summary(spark, warehouse, "2024-02")
    after = set(warehouse.table(summaries.TRIP_SUMMARIES).inputFiles())
    assert {path for path in files if "202401" in path} == {path for path in after if "202401" in path}
    answer = summaries.trip_summary_by_borough(warehouse, zones_dimension(spark, small_tables), [("2024-01", "2024-02")])
    assert all(summaries.TRIP_SUMMARIES in path or "zones" in path for path in answer.inputFiles())


def test_shared_trips_of_stored_counts_equal_the_report(spark, tables, duck):
    found = summaries.shared_trips_by_period(spark, tables)
    assert as_multiset(found.collect()) == as_multiset(duck.execute(SHARED_TRIPS_BY_BOROUGH_ALL_MONTHS_SQL).fetchall())
