"""Column functions: durations, trip types, strict parsers, months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.functions import (
    duration_minutes,
    parse_int_strict,
    parse_timestamp_strict,
    trip_type,
)
from meterline.functions.trips import hour_start
from meterline.months import Month, parse_months


def test_duration_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame(
        [
            ("2024-01-05 10:00:00", "2024-01-05 10:02:30"),  # 150 s -> 3
            ("2024-01-05 10:00:00", "2024-01-05 09:58:30"),  # -90 s -> -2
            ("2024-01-05 10:00:00.9", "2024-01-05 10:00:30.1"),  # 30 whole seconds -> 1 (0.5 rounds up)
            ("2024-01-05 10:00:00", None),
            ("2024-03-10 01:50:00", "2024-03-10 03:10:00"),  # across a clock change: wall-clock 80 minutes
        ],
        "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in rows.select(duration_minutes("a", "b")).collect()]
    assert got == [3.0, -2.0, 1.0, None, 80.0]


def test_duration_is_zone_free_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:50:00' a, TIMESTAMP_NTZ'2024-03-10 03:10:00' b")
        assert df.select(duration_minutes("a", "b")).first()[0] == 80.0
        assert df.select(hour_start("b")).first()[0] == dt.datetime(2024, 3, 10, 3, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_trip_type_null_is_solo(spark):
    df = spark.createDataFrame([(6,), (1,), (None,)], "c int")
    assert [r[0] for r in df.select(trip_type(F.col("c") == 6)).collect()] == ["SharedTrip", "SoloTrip", "SoloTrip"]


def test_strict_timestamp_parser(spark):
    values = [
        ("2024-02-29 10:00:00", dt.datetime(2024, 2, 29, 10, 0)),
        ("2024-02-30 10:00:00", None),
        ("not available", None),
        ("2024-02-01T10:00:00", None),
        ("24/01/2024 07:15", None),
        ("2024-01-01 24:00:00", None),
        ("2024-01-01 10:00:60", None),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),  # a clock-change gap keeps its wall-clock time
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    assert [r[0] for r in df.select(parse_timestamp_strict("s")).collect()] == [e for _, e in values]


def test_strict_int_parser(spark):
    values = [("12", 12), ("-3", -3), ("+4", 4), ("12.0", None), ("abc", None), ("-", None), ("99999999999", None), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    assert [r[0] for r in df.select(parse_int_strict("s")).collect()] == [e for _, e in values]


def test_months():
    assert Month.parse("2024-02") == Month.parse("202402") == Month.parse(202402) == Month(2024, 2)
    assert Month.parse("2024-12").next() == Month(2025, 1)
    assert [m.yyyymm for m in parse_months(["2024-01", "202401", "2024-03"])] == [202401, 202403]
    for bad in ("2024-13", "202400", "24-02", "February", "", True):
        with pytest.raises(ValueError):
            Month.parse(bad)
