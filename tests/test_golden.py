"""Hand-sized golden set: every rule and report on rows built here, with known answers.

All trips, bases and zones below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterline.feeds import FHV, GREEN, YELLOW
from meterline.months import Month
from meterline.operators import reports as R
from meterline.operators.cleaning import clean_fhv, clean_metered, cleaning_audit
from meterline.operators.conform import fhv_fact, metered_fact
from meterline.operators.dimensions import base_dimension, zone_dimension
from meterline.operators.joins import enrich_fhv

JAN = Month(2024, 1)

_METERED_DDL = (
    "VendorID int, {p}_pickup_datetime string, {p}_dropoff_datetime string, passenger_count int, trip_distance double, "
    "RatecodeID int, PULocationID int, DOLocationID int, payment_type int, total_amount double, extra double, source_file string"
)

YELLOW_ROWS = [
    (1, "2024-01-05 10:00:00", "2024-01-05 10:02:30", 1, 1.5, 6, 1, 2, 1, 10.0, 0.5),
    (1, "2024-01-05 10:00:00", "2024-01-05 10:02:30", 1, 1.5, 6, 1, 2, 1, 10.0, 0.5),
    (1, "2024-01-05 10:00:00", "2024-01-05 10:02:30", 1, 1.5, 6, 1, 2, 1, 10.0, 1.0),
    (2, "2024-01-06 09:00:00", "2024-01-06 09:10:00", 2, 3.0, None, 2, 1, None, 20.0, 0.5),
    (2, "2024-01-06 09:00:00", "2024-01-06 09:10:00", 2, 3.0, 1, 2, 1, 5, 20.0, 0.5),
    (1, "2024-01-07 09:00:00", "2024-01-07 09:10:00", 0, 3.0, 1, 2, 1, 1, 9.0, 0.5),
    (1, "2024-01-07 10:00:00", "2024-01-07 10:10:00", None, 3.0, 1, 2, 1, 1, 9.0, 0.5),
    (1, "2024-01-07 11:00:00", "2024-01-07 11:10:00", 1, 0.0, 1, 2, 1, 1, 9.0, 0.5),
    (1, "2024-01-07 12:00:00", "2024-01-07 12:10:00", 1, 3.0, 1, None, 1, 1, 9.0, 0.5),
    (1, "2023-12-31 23:55:00", "2024-01-01 00:05:00", 1, 2.0, 1, 3, 1, 2, 12.0, 0.5),
    (1, "2024-01-31 23:50:00", "2024-02-01 00:00:00", 1, 2.0, 1, 3, 2, 2, 12.0, 0.5),
    (2, "2024-01-01 00:00:00", "2023-12-31 23:58:30", 1, 0.4, 6, 77, 1, 1, -5.0, 0.5),
]
GREEN_ROWS = [
    (1, "2024-01-05 10:00:00", "2024-01-05 10:02:30", 1, 1.5, 6, 1, 2, 1, 10.0, 0.5),
    (2, "2024-01-09 10:00:00", "2024-01-09 10:00:29", 1, 0.1, 1, 3, 3, 2, 3.0, 0.5),
]
FHV_ROWS = [
    ("2024-01-07 08:00:00", "2024-01-07 08:20:00", 3, 1, 1, "B00001", None, "fhv_tripdata_2024-01_001.csv"),
    ("2024-01-07 09:00:00", "2024-01-07 09:05:29", 1, 2, None, "B00001", None, "fhv_tripdata_2024-01_001.csv"),
    ("2024-01-07 10:00:00", "2024-01-07 10:10:00", None, 2, 1, "B00001", None, "fhv_tripdata_2024-01_001.csv"),
    ("2024-01-07 08:00:00", "2024-01-07 08:20:00", 3, 1, 1, "B00001", None, "fhv_tripdata_2024-01_002.csv"),
    ("2024-01-08 08:00:00", "2024-01-08 08:07:00", 1, 3, 2, "B00002", None, "fhv_tripdata_2024-01_002.csv"),
    ("2024-01-08 09:00:00", "2024-01-08 09:30:00", 1, 3, 1, "B99999", None, "fhv_tripdata_2024-01_002.csv"),
    ("2024-01-08 10:00:00", None, 2, 3, None, "B00002", None, "fhv_tripdata_2024-01_002.csv"),
]


def _metered(spark, rows, prefix, file_name):
    df = spark.createDataFrame([r + (file_name,) for r in rows], _METERED_DDL.format(p=prefix))
    for c in (f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"):
        df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return df


@pytest.fixture(scope="module")
def raw(spark):
    yellow = _metered(spark, YELLOW_ROWS, "tpep", "yellow_tripdata_2024-01.csv")
    green = _metered(spark, GREEN_ROWS, "lpep", "green_tripdata_2024-01.csv")
    fhv = spark.createDataFrame(
        FHV_ROWS,
        "Pickup_DateTime string, DropOff_datetime string, PUlocationID int, DOlocationID int, SR_Flag int, "
        "Dispatching_base_number string, Dispatching_base_num string, source_file string",
    )
    for c in ("Pickup_DateTime", "DropOff_datetime"):
        fhv = fhv.withColumn(c, F.col(c).cast("timestamp_ntz"))
    bases = spark.createDataFrame(
        [
            ("B00001", "First Cars", 2125550100, "No", "Black Car", ("1", "Main St", "Springfield", "NY", "01001"), ("40.70", "-73.90", "(40.70, -73.90)")),
            ("B00002", "Second Cars", None, None, "Livery", None, None),
        ],
        "license_number string, entity_name string, telephone_number bigint, shl_endorsed string, type_of_base string, "
        "address struct<building:string,street:string,city:string,state:string,postcode:string>, "
        "geo_location struct<latitude:string,longitude:string,location:string>",
    )
    zones = spark.createDataFrame(
        [(1, "North", "N1", "x"), (2, "North", "N2", "x"), (3, "South", "S1", "x"), (4, "Unknown", "U1", None), (5, "Unknown", "U2", None)],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    return {"yellow": yellow, "green": green, "fhv": fhv, "bases": base_dimension(bases), "zones": zone_dimension(zones)}


def _facts(raw):
    yellow = metered_fact(clean_metered(raw["yellow"], YELLOW), YELLOW)
    green = metered_fact(clean_metered(raw["green"], GREEN), GREEN)
    fhv = fhv_fact(clean_fhv(raw["fhv"], FHV), FHV)
    return yellow, green, fhv


def test_yellow_audit(raw):
    rows = cleaning_audit(raw["yellow"], YELLOW, JAN).orderBy("step_no").collect()
    assert [(r.step, r.rows_before, r.rows_after) for r in rows] == [
        ("positive", 12, 9),
        ("located", 9, 8),
        ("deduplicated", 8, 6),
        ("in_window", 6, 4),
    ]


def test_fhv_audit(raw):
    rows = cleaning_audit(raw["fhv"], FHV, JAN).orderBy("step_no").collect()
    assert [(r.step, r.rows_before, r.rows_after) for r in rows] == [("located", 7, 6), ("deduplicated", 6, 5), ("in_window", 5, 4)]


def test_fact_durations_and_layouts(raw):
    yellow, green, fhv = _facts(raw)
    assert sorted(r[0] for r in yellow.select("TripTimeInMinutes").collect()) == [-2, 3, 3, 10, 10, 10]
    assert sorted(r[0] for r in green.select("TripTimeInMinutes").collect()) == [0, 3]
    assert sorted((r[0] is not None, r[0]) for r in fhv.select("TripTimeInMinutes").collect()) == [
        (False, None), (True, 5), (True, 7), (True, 20), (True, 30)
    ]
    assert len(yellow.columns) == 14 and len(fhv.columns) == 10
    assert dict(yellow.dtypes)["PickupTime"] == "timestamp_ntz"
    assert sorted(r.TripType for r in yellow.collect()).count("SharedTrip") == 3


def test_window_removes_null_drop(raw):
    fhv = fhv_fact(clean_fhv(raw["fhv"], FHV, JAN), FHV)
    assert sorted(r[0] for r in fhv.select("TripTimeInMinutes").collect()) == [5, 7, 20, 30]


def test_enriched_and_trip_time_by_base(raw):
    _, _, fhv = _facts(raw)
    enriched = enrich_fhv(fhv, raw["bases"])
    assert enriched.count() == 4
    assert len(enriched.columns) == 16 and enriched.columns[0] == "BaseLicenseNumber"
    rows = R.trip_time_by_base(enriched, JAN).collect()
    assert [tuple(r) for r in rows] == [(None, "Livery", 7.0), ("Springfield", "Black Car", 25.0)]


def test_merged_trips_distinct_union(raw):
    yellow, green, _ = _facts(raw)
    assert R.merged_trips(green, yellow).count() == 7
    assert R.merged_trip_rows(green, yellow).count() == 8


def test_shared_trips_by_borough(raw):
    yellow, green, fhv = _facts(raw)
    enriched = enrich_fhv(fhv, raw["bases"])
    rows = R.shared_trips_by_borough(raw["zones"], green, yellow, enriched).collect()
    assert [tuple(r) for r in rows] == [
        ("North", None, 1),
        ("North", "Green", 1),
        ("North", "Yellow", 2),
        ("South", "Black Car", 1),
        ("Unknown", None, 2),
    ]


def test_trips_for_base_code_and_sql_agree(spark, raw):
    _, _, fhv = _facts(raw)
    enriched = enrich_fhv(fhv, raw["bases"])
    enriched.createOrReplaceTempView("golden_enriched")
    code = R.trips_for_base(enriched, "B00001", 10).collect()
    sql = R.trips_for_base_sql(spark, "golden_enriched", "B00001", 10).collect()
    assert len(code) == len(sql) == 2
    assert sorted(map(tuple, code), key=repr) == sorted(map(tuple, sql), key=repr)
    assert R.trips_for_base(enriched, "b00001", 10).count() == 0
    assert R.trips_for_base(enriched, "B00001", 1).count() == 1


# Made-up lookup files; the second JSON line is cut off on purpose.
RATE_CODES_JSON = ['{"RateCodeID": 1, "RateCode": "Standard"}', '{"RateCodeID": 2, "RateCode":', '{"RateCodeID": 6, "RateCode": "Shared"}']
RATE_CODES_CSV = ["RateCodeID,RateCode", "1,Standard", "2", "6,Shared,surplus"]
PAYMENT_TYPES_JSON = ['{"PaymentTypeID": 1, "PaymentType": "Card"}', '{"PaymentTypeID": 2, "PaymentType": "Cash"}', '{"PaymentTypeID": 5, "PaymentType": "Unknown"}']


def _file_lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")


def test_lookup_files(spark, tmp_path):
    from meterline.operators.dimensions import payment_type_dimension, rate_code_dimension
    from meterline.schemas import RATE_CODE_SCHEMA
    from meterline.sources.quarantine import quarantine_json_lines, read_rejects
    from meterline.sources.records import csv_lines_permissive, json_lines_permissive

    rate_json = _file_lines(spark, "rate_codes.json", RATE_CODES_JSON)
    permissive = json_lines_permissive(rate_json, RATE_CODE_SCHEMA).collect()
    assert len(permissive) == 3 and sum(r._corrupt_record is not None for r in permissive) == 1
    assert sorted(r.RateCodeID for r in rate_code_dimension(rate_json).collect()) == [1, 6]
    csv_rows = [tuple(r) for r in csv_lines_permissive(_file_lines(spark, "rate_codes.csv", RATE_CODES_CSV), "RateCodeID string, RateCode string").collect()]
    assert csv_rows == [("1", "Standard"), ("2", None), ("6", "Shared")]
    accepted, folder = quarantine_json_lines(rate_json, RATE_CODE_SCHEMA, str(tmp_path / "rejects"))
    assert accepted.count() == 2 and read_rejects(spark, folder).count() == 1
    payments = sorted(map(tuple, payment_type_dimension(_file_lines(spark, "payment_types.json", PAYMENT_TYPES_JSON)).collect()))
    assert payments == [(1, "Card"), (2, "Cash"), (5, "Unknown")]
