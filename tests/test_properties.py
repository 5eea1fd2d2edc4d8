"""Property tests: column functions against plain-Python brute force, cleaning invariants."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.feeds import YELLOW
from meterline.functions import duration_minutes, parse_int_strict, parse_timestamp_strict
from meterline.operators.cleaning import clean_metered
from meterline.operators.conform import metered_fact

MOMENTS = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(MOMENTS, MOMENTS), min_size=1, max_size=40))
def test_duration_matches_brute_force(spark, pairs):
    utc = dt.timezone.utc
    rows = [(a.replace(tzinfo=utc).timestamp(), b.replace(tzinfo=utc).timestamp()) for a, b in pairs]
    df = spark.createDataFrame(rows, "a double, b double").select(
        F.timestamp_micros((F.col("a") * 1_000_000).cast("bigint")).cast("timestamp_ntz").alias("a"),
        F.timestamp_micros((F.col("b") * 1_000_000).cast("bigint")).cast("timestamp_ntz").alias("b"),
    )
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    expected = []
    for a, b in pairs:
        seconds = math.floor(b.replace(tzinfo=utc).timestamp()) - math.floor(a.replace(tzinfo=utc).timestamp())
        value = seconds / 60.0
        expected.append(math.copysign(math.floor(abs(value) + 0.5), value) + 0.0)
    assert [g + 0.0 for g in got] == expected


TEXT = st.one_of(
    st.text(alphabet="0123456789-: +T", min_size=0, max_size=22),
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
)


def _python_timestamp(text):
    if len(text) != 19 or text[4] != "-" or text[7] != "-" or text[10] != " " or text[13] != ":" or text[16] != ":":
        return None
    digits = text[:4] + text[5:7] + text[8:10] + text[11:13] + text[14:16] + text[17:19]
    if not digits.isdigit() or not digits.isascii():
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_strict_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(parse_timestamp_strict("s")).collect()] == [_python_timestamp(t) for t in texts]


def _python_int(text):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isdigit() or not body.isascii():
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789+-. a", max_size=12), st.integers(-(2**33), 2**33).map(str)), min_size=1, max_size=60))
def test_strict_int_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(parse_int_strict("s")).collect()] == [_python_int(t) for t in texts]


def _trip_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = dt.datetime(2024, 2, 1) + dt.timedelta(seconds=rng.randrange(0, 28 * 86400))
        end = start + dt.timedelta(seconds=rng.randrange(-120, 5000))
        rows.append(
            (
                rng.choice([1, 2]), start, end, rng.choice([None, 0, 1, 2]), rng.choice([None, 0.0, 1.5, 3.2]),
                rng.choice([None, 1, 6]), rng.choice([None, 1, 2, 3]), rng.choice([None, 4, 5]), rng.choice([None, 1, 2]),
                rng.choice([5.0, -5.0]), rng.choice([0.0, 0.5]), "yellow_tripdata_2024-02.csv",
            )
        )
    return rows


_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int, "
    "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, total_amount double, "
    "extra double, source_file string"
)


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000))
def test_cleaning_ignores_copies_and_order(spark, seed):
    rows = _trip_rows(seed, 60)
    once = metered_fact(clean_metered(spark.createDataFrame(rows, _DDL), YELLOW), YELLOW)
    shuffled = rows * 3
    random.Random(seed).shuffle(shuffled)
    copied = spark.createDataFrame(shuffled, _DDL).repartition(5).withColumn(
        "source_file", F.lit("yellow_tripdata_2024-02.csv")
    )
    again = metered_fact(clean_metered(copied, YELLOW), YELLOW)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_exact_sum_is_order_free_and_survives_misfits(spark):
    from meterline.functions.trips import exact_mean, exact_sum

    values = [0.1, 0.2, 0.3, 1e-7, 123456.789, -0.3] * 50
    rows = [(v, i % 4) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "x double, g int")
    totals = {df.repartition(n).agg(exact_sum("x")).first()[0] for n in (1, 3, 7, 11)}
    assert len(totals) == 1
    assert df.agg(exact_mean("x")).first()[0] == totals.pop() / len(values)
    odd = spark.createDataFrame([(1.5,), (1e40,), (None,)], "x double")
    assert odd.agg(exact_sum("x")).first()[0] == 1e40 + 1.5
    nan = spark.createDataFrame([(1.5,), (float("nan"),)], "x double")
    assert math.isnan(nan.agg(exact_sum("x")).first()[0])


ZONES = st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["North", "South", "East"])), min_size=1, max_size=10)
PICKUPS = st.lists(st.tuples(st.sampled_from(["Green", "Yellow", "FHV"]), st.integers(0, 10), st.sampled_from([None, "Livery", "Black Car"]), st.booleans()), max_size=40)


@settings(max_examples=6, deadline=None)
@given(ZONES, PICKUPS)
def test_shared_trips_by_borough_matches_brute_force(spark, zones, pickups):
    from meterline.operators.reports import shared_trips_by_borough

    zone_df = spark.createDataFrame(zones, "LocationID int, Borough string")

    def trips(feed):
        rows = [(pu, "SharedTrip" if shared else "SoloTrip", base) for f, pu, base, shared in pickups if f == feed]
        return spark.createDataFrame(rows, "PickupLocationId int, TripType string, BaseType string")

    got = [tuple(r) for r in shared_trips_by_borough(zone_df, trips("Green"), trips("Yellow"), trips("FHV")).collect()]
    counts = {}
    for location, borough in zones:
        labels = [(f if f != "FHV" else base) for f, pu, base, shared in pickups if shared and pu == location]
        for label in labels or [None]:
            counts[(borough, label)] = counts.get((borough, label), 0) + 1
    expected = sorted(((b, t, n) for (b, t), n in counts.items()), key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert got == expected


FIELD = st.one_of(
    st.just(""),
    st.builds(lambda d, h: f"2024-02-{d:02d} {h:02d}:15:00", st.integers(1, 31), st.integers(0, 25)),
    st.integers(-5, 3_000_000_000).map(str),
    st.sampled_from(["B50007", " b2", "12.0", "abc", "-", "N/A", "B1, annex"]),
)


def _python_classify(fields):
    """Outcome and typed fields of one line built from ``fields`` (quoted when holding a comma)."""
    if len(fields) != 7:
        return "rejected", None
    typed = []
    for i, f in enumerate(fields):
        if f == "":
            typed.append(None)
            continue
        if i < 2:
            value = _python_timestamp(f)
        elif i < 5:
            value = _python_int(f)
        else:
            value = f
        if value is None:
            return "rejected", None
        typed.append(value)
    return "accepted", tuple(typed)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=5, max_size=8), min_size=1, max_size=40))
def test_line_classifier_matches_python(spark, lines):
    from meterline.sources.lines import classify_fhv_lines

    texts = [",".join(f'"{f}"' if "," in f else f for f in fields) for fields in lines]
    df = spark.createDataFrame([("f.csv", i + 2, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in classify_fhv_lines(df).collect()}
    for i, fields in enumerate(lines):
        row = got[i + 2]
        if texts[i] == "":
            assert row.outcome == "empty"
            continue
        outcome, typed = _python_classify(fields)
        assert row.outcome == outcome, (texts[i], row.outcome)
        if typed is not None:
            assert tuple(row[:7]) == typed


def _python_tolerant(fields):
    padded = (list(fields) + [""] * 7)[:7]
    typed = []
    for i, f in enumerate(padded):
        if f == "":
            typed.append(None)
        elif i < 2:
            typed.append(_python_timestamp(f))
        elif i < 5:
            typed.append(_python_int(f))
        else:
            typed.append(f)
    return tuple(typed)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=9), min_size=1, max_size=40))
def test_tolerant_parser_matches_python(spark, lines):
    from meterline.sources.lines import parse_fhv_lines

    texts = [",".join(f'"{f}"' if "," in f else f for f in fields) for fields in lines]
    df = spark.createDataFrame([("f.csv", i + 2, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    got = {r.line_no: tuple(r[:7]) for r in parse_fhv_lines(df).collect()}
    for i, fields in enumerate(lines):
        if texts[i] == "":
            assert i + 2 not in got
        else:
            assert got[i + 2] == _python_tolerant(fields), texts[i]


def _write_trip_tables(spark, folder, trips, zones):
    """Write minimal landed tables: one clean, distinct trip per row; made up for the test."""
    metered = (
        "VendorID int, {p}_pickup_datetime timestamp_ntz, {p}_dropoff_datetime timestamp_ntz, passenger_count int, "
        "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, total_amount double, source_file string"
    )
    start = dt.datetime(2024, 2, 3, 8, 0)
    for feed, prefix, table in (("Yellow", "tpep", "yellow_trips"), ("Green", "lpep", "green_trips")):
        rows = [
            (1, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 9), 1, 1.0, 1, pu, do, 1, 10.0, f"{table.split('_')[0]}_tripdata_2024-02.csv")
            for i, (f, pu, do) in enumerate(trips) if f == feed
        ]
        spark.createDataFrame(rows, metered.format(p=prefix)).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    fhv = [
        (start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 9), pu, do, None, "B1", None, "fhv_tripdata_2024-02_001.csv")
        for i, (f, pu, do) in enumerate(trips) if f == "FHV"
    ]
    spark.createDataFrame(
        fhv,
        "Pickup_DateTime timestamp_ntz, DropOff_datetime timestamp_ntz, PUlocationID int, DOlocationID int, SR_Flag int, "
        "Dispatching_base_number string, Dispatching_base_num string, source_file string",
    ).write.mode("overwrite").parquet(f"{folder}/fhv_trips.parquet")
    spark.createDataFrame([(z, b, f"Z{z}", "x") for z, b in zones], "LocationID int, Borough string, Zone string, service_zone string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/zones.parquet")


TRIPS = st.lists(st.tuples(st.sampled_from(["Yellow", "Green", "FHV"]), st.integers(1, 6), st.integers(1, 6)), min_size=1, max_size=30)
MULTI_ZONES = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["North", "South"])), min_size=1, max_size=8)


@settings(max_examples=3, deadline=None)
@given(TRIPS, MULTI_ZONES)
def test_borough_reports_count_every_borough_of_an_id(spark, tmp_path_factory, trips, zones):
    from meterline.plans import reports

    folder = str(tmp_path_factory.mktemp("tables"))
    _write_trip_tables(spark, folder, trips, zones)
    pairs = sorted(set(zones))
    boroughs = {}
    for z, b in pairs:
        boroughs.setdefault(z, []).append(b)
    expected = {}
    for feed, pu, do in trips:
        for pb in boroughs.get(pu, [None]):
            for db in boroughs.get(do, [None]):
                expected[(feed, pb, db)] = expected.get((feed, pb, db), 0) + 1
    got = {(r.TaxiType, r.pickup_borough, r.dropoff_borough): r.trips for r in reports.borough_flow_matrix(spark, folder).collect()}
    assert got == expected
    per_zone = {}
    for _, pu, _ in trips:
        per_zone[pu] = per_zone.get(pu, 0) + 1
    ranked = {}
    for z, b in pairs:
        if z in per_zone:
            ranked.setdefault(b, []).append((-per_zone[z], z))
    top = {(b, i + 1): (z, -n) for b, items in ranked.items() for i, (n, z) in enumerate(sorted(items)[:5])}
    got_top = {(r.Borough, r.rank): (r.LocationID, r.trips) for r in reports.top_pickup_zones_per_borough(spark, folder).collect()}
    assert got_top == top
