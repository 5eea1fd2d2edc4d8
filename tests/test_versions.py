"""Versions of the warehouse: whole, lasting, and one per load."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.plans import reports
from meterline.plans.loads import LoadInterrupted
from meterline.plans.versions import load_version, version_contents
from meterline.versions import Part, VersionedWarehouse


@pytest.fixture(scope="module")
def loaded(spark, small_tables, tmp_path_factory):
    warehouse = VersionedWarehouse(spark, str(tmp_path_factory.mktemp("versions")))
    assert load_version(spark, small_tables, "2024-01", warehouse, "a") == 1
    return warehouse


@pytest.mark.parametrize("writes", [1, 4, 7, 8])
def test_a_stopped_load_changes_nothing_for_readers(spark, small_tables, loaded, writes):
    before = loaded.version()
    trips = before.table("FactYellowTaxiTripData")
    count = trips.count()
    with pytest.raises(LoadInterrupted):
        load_version(spark, small_tables, "2024-01", loaded, f"stopped after {writes}", in_window=True, stop_after=writes)
    assert loaded.latest() == before.number and loaded.version_of_load(f"stopped after {writes}") is None
    assert trips.count() == count == loaded.version().table("FactYellowTaxiTripData").count()


def test_a_reader_keeps_its_version_and_reports_read_any(spark, small_tables, loaded):
    reading = loaded.version()
    held = reading.table("FactGreenTaxiTripData")
    rows = held.count()
    number = load_version(spark, small_tables, "2024-02", loaded, "b")
    assert number == reading.number + 1 and held.count() == rows
    assert load_version(spark, small_tables, "2024-02", loaded, "b") == number == loaded.latest()
    assert loaded.version().months("TripDetails") == [202401, 202402]
    for month, source in (("2024-01", reading), ("2024-02", loaded.version())):
        report = reports.shared_trips_by_borough(spark, source, month).collect()
        assert report == reports.shared_trips_by_borough(spark, small_tables, month).collect()
    counts = Counter()
    for row in version_contents(loaded).where("process_month is not null").collect():
        counts[row["version"], row["process_month"]] += row["rows"] * (-1 if row["table_name"] == "TripDetails" else 1)
    assert not any(counts.values())


def test_two_loads_that_publish_at_once_both_stay(spark, tmp_path, monkeypatch):
    warehouse = VersionedWarehouse(spark, str(tmp_path))
    mine = warehouse.write(spark.range(3), "Numbers", "2024-01")
    rename, late = warehouse._rename_if_new, []

    def other_first(source, target):
        if not late:
            late.append(True)
            warehouse.publish("other", [warehouse.write(spark.range(5), "Numbers", "2024-02")])
        return rename(source, target)

    monkeypatch.setattr(warehouse, "_rename_if_new", other_first)
    assert warehouse.publish("mine", [mine]) == 2
    assert Counter(row["ProcessMonth"] for row in warehouse.version().table("Numbers").collect()) == {202401: 3, 202402: 5}
    assert isinstance(warehouse.version(1).parts[0], Part) and warehouse.version(1).months("Numbers") == [202402]


def test_an_append_counts_once(spark, tmp_path, monkeypatch):
    warehouse = VersionedWarehouse(spark, str(tmp_path))
    warehouse.append("monday", spark.range(3), "Numbers", "2024-01")
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "publish", lambda *args, **kwargs: 1 / 0)  # stops after its rows are written
        with pytest.raises(ZeroDivisionError):
            warehouse.append("tuesday", spark.range(5), "Numbers", "2024-01")
    for _ in range(2):
        assert warehouse.append("tuesday", spark.range(5), "Numbers", "2024-01") == 2
    assert warehouse.version().table("Numbers").count() == 8 and warehouse.version().months("Numbers") == [202401]


def test_changed_names_reach_the_months_of_earlier_loads(spark, small_tables, tmp_path):
    changed = tmp_path / "tables"  # the same tables, with boroughs in capitals
    changed.mkdir()
    for name in os.listdir(small_tables):
        if name != "zones.parquet":
            os.symlink(os.path.join(small_tables, name), changed / name)
    zones = spark.read.parquet(f"{small_tables}/zones.parquet")
    zones.withColumn("Borough", F.upper("Borough")).write.parquet(str(changed / "zones.parquet"))
    warehouse = VersionedWarehouse(spark, str(tmp_path / "warehouse"))
    load_version(spark, small_tables, "2024-01", warehouse, "a")
    load_version(spark, str(changed), "2024-02", warehouse, "b")
    for number, months in ((1, [(202401, False)]), (2, [(202401, True), (202402, True)])):
        named = warehouse.version(number).table("TripDetails").where("PickupBorough is not null")
        in_capitals = named.groupBy("ProcessMonth").agg(F.every(F.col("PickupBorough") == F.upper("PickupBorough")))
        assert sorted(map(tuple, in_capitals.collect())) == months
