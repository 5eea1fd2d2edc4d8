"""Trips under way and shareable trips, against counting by hand on made-up times."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from meterline.months import Month
from meterline.plans import capacity

START = dt.datetime(2024, 2, 1)


def test_long_short_and_touching_trips(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    trips = [(-30, 1.5), (0.5, 1), (1, 1.25), (1.25, 1.5), (2, 2), (3, 2), (4, None), (695.5, 800)]
    rows = [("A", at(a), None if b is None else at(b)) for a, b in trips] + [("B", at(5), at(5.5))]
    df = spark.createDataFrame(rows, "kind string, PickupTime timestamp_ntz, DropTime timestamp_ntz")
    month = Month.parse("2024-02")
    found = {(row[0], (row[1] - START) / dt.timedelta(hours=1)): (row[2], row[3]) for row in capacity.running_trips(df, ["kind"], month.start(), month.end()).collect()}
    assert len(found) == 2 * 29 * 24
    busy = {key: value for key, value in found.items() if value != (0, 0)}
    assert busy == {("A", 0): (2, 1.5), ("A", 1): (2, 1.0), ("A", 695): (1, 0.5), ("B", 5): (1, 0.5)}


def most_pairs(times, within=300):
    """The most pairs, by trying to pair or to leave out each trip in turn."""
    best = [0, 0]
    for i in range(1, len(times)):
        close = times[i] - times[i - 1] <= within
        best.append(max(best[-1], best[-2] + 1 if close else 0))
    return best[-1] if times else 0


def test_pairs_of_busy_and_quiet_routes_over_midnight(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randrange(0, 3 * 86_400, 50) + rng.choice([0, 0.5])) for _ in range(900)] + [(3, 10.0)]
    rows += [(4, 86_400 * day - 100.0) for day in range(1, 4)] + [(4, 86_400 * day + 200.0) for day in range(1, 4)] + [(4, 86_400 + 500.5)]
    df = spark.createDataFrame([(route, START + dt.timedelta(seconds=second)) for route, second in rows], "route int, time timestamp_ntz")
    times = defaultdict(list)
    for route, second in rows:
        times[route].append(second)
    found = {row[0]: (row[1], row[2]) for row in capacity.shareable_pairs(df, ["route"], "time").collect()}
    assert found == {route: (len(some), most_pairs(sorted(some))) for route, some in times.items()}
    assert capacity.shareable_pairs(df.where(F.lit(False)), ["route"], "time").count() == 0


def test_trips_of_a_slot_share_a_chain_and_unknown_routes_or_times_are_left_out(spark):
    at = lambda *seconds: [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second) for second in seconds]
    busy = [(1, 1, time) for time in at(-300, -0.5, 0, 0, 0.5, 299.999999, 300, 600, 900.000001)]
    exact = [(1, 2, time) for time in at(-450, -150, 150.000001)]
    unknown = [(None, 1, at(0)[0]), (1, None, at(0)[0]), (1, 1, None), (2, 2, None)]
    df = spark.createDataFrame(busy + exact + unknown, "a int, b int, time timestamp_ntz")
    found = {tuple(row) for row in capacity.shareable_pairs(df, ["a", "b"], "time").collect()}
    assert found == {(1, 1, 9, 4), (1, 2, 3, 1)}
    at_once = {tuple(row) for row in capacity.shareable_pairs(df, ["a", "b"], "time", within=0).collect()}
    assert at_once == {(1, 1, 9, 1), (1, 2, 3, 0)}


def test_shareable_trips_are_read_once(spark, small_tables):
    scans = capacity.shareable_solo_trips(spark, small_tables)._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")
    assert scans == len(capacity.TIMED_FEEDS)
