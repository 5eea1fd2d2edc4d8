"""Rows clustered by zone and time, against the statistics of the files they are written to."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.feeds import YELLOW
from meterline.operators.clustering import clustered, interleaved
from meterline.plans.exports import clustered_trip_files, write_clustered_trips
from meterline.plans.facts import feed_fact


def test_bits_are_taken_in_turns(spark):
    rows = spark.createDataFrame([(0b101, 0b011), (None, 1), (0, 0), (1023, 1023)], "a int, b int")
    found = [row[0] for row in rows.select(interleaved([F.col("a"), F.col("b")])).collect()]
    assert found == [0b011011, 2, 0, (1 << 20) - 1]
    with pytest.raises(ValueError):
        interleaved([F.col("a")] * 7)


def test_a_filter_on_zone_and_day_skips_most_row_groups(spark, tmp_path):
    trips = spark.range(60_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(260)) + 1).cast("int").alias("PickupLocationId"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(29)) + 1).cast("int").alias("TripDay"),
        "id",
    )
    path = str(tmp_path / "trips")
    write_clustered_trips(trips, path, row_group_bytes=16_384, files=4)
    written = spark.read.parquet(path)
    assert written.count() == 60_000 and written.exceptAll(trips).count() == 0

    groups = []
    for name in glob.glob(f"{path}/*.parquet"):
        metadata = pq.ParquetFile(name).metadata
        groups += [metadata.row_group(i) for i in range(metadata.num_row_groups)]
    needed = {}
    for zone, day in [(132, 12), (1, 1), (260, 29), (70, 20)]:
        ranges = [(group.column(0).statistics, group.column(1).statistics) for group in groups]
        needed[zone, day] = sum(zones.min <= zone <= zones.max and days.min <= day <= days.max for zones, days in ranges)
    assert len(groups) >= 20
    assert all(1 <= count <= len(groups) / 4 for count in needed.values()), (len(groups), needed)


def test_files_list_all_trips(spark, tables):
    found = clustered_trip_files(spark, tables).agg(F.sum("trips"), F.min("first_day"), F.max("greatest_zone")).first()
    trips = feed_fact(spark, tables, YELLOW)
    assert found == trips.agg(F.count("*"), F.min("TripDay"), F.max("PickupLocationId")).first()


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "a int")
    assert clustered(nothing, [F.col("a")]).count() == 0
