"""Streaming jobs against their batch counterparts, across stops and restarts (rows made up)."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from meterline.feeds import YELLOW
from meterline.operators.cleaning import clean_metered
from meterline.operators.conform import metered_fact
from meterline.schemas import FHV_HEADER
from meterline.sources.lines import accepted_fhv_rows, classify_fhv_lines
from meterline.streaming import jobs as S

FILES = {
    "fhv_tripdata_2024-02_001.csv": [
        FHV_HEADER,
        "2024-02-07 22:52:28,2024-02-07 22:59:35,220,1,,B50014,",
        "2024-02-30 10:00:00,2024-02-07 22:59:35,220,1,,B50014,",
        "",
        "2024-02-03 18:44:10,2024-02-03 18:52:36,2,119,1,B50613,B50613\r",
    ],
    "fhv_tripdata_2024-02_002.csv": [
        "﻿" + FHV_HEADER,
        "2024-02-07 22:52:28,2024-02-07 22:59:35,220,1,,B50014,",
        FHV_HEADER,
        "2024-02-09 01:00:00,2024-02-09 01:10:00,abc,1,,B50014,",
    ],
    "fhv_tripdata_2024-02_003.csv": [
        FHV_HEADER,
        '2024-01-20 07:08:39,2024-01-20 07:16:05,138,228,1,B50007,"B50007, annex"',
        "2024-02-09 01:00:00,2024-02-09 01:10:00,3,1,,B50014,,x",
    ],
}


def _write(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(("\n".join(lines) + "\n").encode("utf-8"))


def _batch_accepted(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return accepted_fhv_rows(classify_fhv_lines(lines))


def test_landing_stream_matches_batch_across_restarts(spark, tmp_path):
    landing, out, rejects, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "rejects", tmp_path / "ckpt"
    names = list(FILES)
    _write(landing, names[0], FILES[names[0]])
    S.start_fhv_landing_stream(spark, str(landing), str(out), str(rejects), str(ckpt)).awaitTermination()
    for name in names[1:]:
        _write(landing, name, FILES[name])
    query = S.start_fhv_landing_stream(spark, str(landing), str(out), str(rejects), str(ckpt), max_files_per_trigger=1)
    query.awaitTermination()
    again = S.start_fhv_landing_stream(spark, str(landing), str(out), str(rejects), str(ckpt))
    again.awaitTermination()
    streamed = S.read_fhv_landing_output(spark, str(out))
    expected = _batch_accepted(spark)
    assert streamed.count() == expected.count() == 4
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    assert spark.read.parquet(str(rejects)).count() == 3


def _yellow(spark, rows):
    ddl = (
        "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int, trip_distance double, "
        "RatecodeID int, PULocationID int, DOLocationID int, payment_type int, total_amount double, extra double, source_file string"
    )
    df = spark.createDataFrame(rows, ddl)
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return df


YELLOW_ROWS = [
    (1, "2024-01-05 10:00:00", "2024-01-05 10:02:30", 1, 1.5, 6, 1, 2, 1, 10.0, 0.5, "yellow_tripdata_2024-01.csv"),
    (1, "2024-01-05 10:00:00", "2024-01-05 10:02:30", 1, 1.5, 6, 1, 2, 1, 10.0, 0.5, "yellow_tripdata_2024-01.csv"),
    (2, "2024-01-06 09:00:00", "2024-01-06 09:10:00", 2, 3.0, None, 2, 1, None, 20.0, 0.5, "yellow_tripdata_2024-01.csv"),
    (2, "2024-01-06 09:00:00", "2024-01-06 09:10:00", 2, 3.0, 1, 2, 1, 5, 20.0, 0.5, "yellow_tripdata_2024-02.csv"),
    (2, "2024-01-06 09:00:00", "2024-01-06 09:10:00", 2, 3.0, 1, 2, 1, 5, 20.0, 0.5, "yellow_tripdata_2024-02.csv"),
    (1, "2024-02-07 09:00:00", "2024-02-07 09:10:00", 0, 3.0, 1, 2, 1, 1, 9.0, 0.5, "yellow_tripdata_2024-02.csv"),
]


def test_metered_stream_equals_monthly_facts(spark, tmp_path):
    landing, staged, out, ckpt = tmp_path / "landing", tmp_path / "staged", tmp_path / "out", tmp_path / "ckpt"
    all_rows = _yellow(spark, YELLOW_ROWS)
    schema = all_rows.schema
    _yellow(spark, YELLOW_ROWS[:3]).write.parquet(str(staged / "a"))
    _yellow(spark, YELLOW_ROWS[3:]).write.parquet(str(staged / "b"))
    landing.mkdir()
    for phase in ("a", "b"):
        for part in (staged / phase).glob("part-*"):
            shutil.move(str(part), str(landing / f"{phase}-{part.name}"))
        trips = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
        S.start_fact_stream(spark, trips, YELLOW, str(out), str(ckpt)).awaitTermination()
    streamed = S.read_fact_stream(spark, str(out), YELLOW)
    batch = metered_fact(clean_metered(all_rows.withColumn("ProcessMonth", F.expr("int(replace(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}', 0), '-', ''))")), YELLOW), YELLOW)
    cols = batch.columns
    assert streamed.count() == batch.count() == 3
    assert streamed.select(*cols).exceptAll(batch).count() == 0


def test_hourly_pickups_ignore_rows_outside_span(spark, tmp_path):
    rows = YELLOW_ROWS + [(1, "2023-11-30 23:59:59", "2023-12-01 00:10:00", 1, 1.0, 1, None, 2, 1, 5.0, 0.0, "yellow_tripdata_2024-01.csv")]
    df = _yellow(spark, rows)
    df.write.parquet(str(tmp_path / "land"))
    trips = spark.readStream.schema(df.schema).parquet(str(tmp_path / "land"))
    result = S.hourly_zone_pickups(trips, YELLOW.pickup, YELLOW.pickup_zone, "2023-12-01 00:00:00", "2024-04-01 00:00:00")
    S.start_complete_table(result, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = {(r.window_start.isoformat(), r.PULocationID): r.trips for r in S.read_latest(spark, str(tmp_path / "out")).collect()}
    assert got == {("2024-01-05T10:00:00", 1): 2, ("2024-01-06T09:00:00", 2): 3, ("2024-02-07T09:00:00", 2): 1}


def test_fhv_fact_stream_dedups_across_files_and_batches(spark, tmp_path):
    from meterline.feeds import FHV
    from meterline.operators.cleaning import clean_fhv
    from meterline.operators.conform import fhv_fact

    ddl = (
        "Pickup_DateTime string, DropOff_datetime string, PUlocationID int, DOlocationID int, SR_Flag int, "
        "Dispatching_base_number string, Dispatching_base_num string, source_file string"
    )
    first = [
        ("2024-02-07 08:00:00", "2024-02-07 08:20:00", 3, 1, 1, "B1", None, "fhv_tripdata_2024-02_001.csv"),
        ("2024-02-07 09:00:00", None, 3, 1, None, " b2", None, "fhv_tripdata_2024-02_001.csv"),
        ("2024-02-07 10:00:00", "2024-02-07 10:05:00", None, 1, None, "B1", None, "fhv_tripdata_2024-02_001.csv"),
    ]
    second = [
        ("2024-02-07 08:00:00", "2024-02-07 08:20:00", 3, 1, 1, "B1", None, "fhv_tripdata_2024-02_002.csv"),
        ("2024-02-07 08:00:00", "2024-02-07 08:20:00", 3, 1, 1, "B1", None, "fhv_tripdata_2024-03_001.csv"),
        ("2024-02-07 11:00:00", "2024-02-07 11:05:00", 4, 2, 2, "B1", "x", "fhv_tripdata_2024-02_002.csv"),
    ]

    def frame(rows):
        df = spark.createDataFrame(rows, ddl)
        for c in ("Pickup_DateTime", "DropOff_datetime"):
            df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
        return df

    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    schema = frame(first).schema

    def landed():
        return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(str(landing))

    frame(first).write.parquet(str(landing / "a"))
    S.start_fact_stream(spark, landed(), FHV, str(out), str(ckpt)).awaitTermination()
    frame(second).write.parquet(str(landing / "b"))
    S.start_fact_stream(spark, landed(), FHV, str(out), str(ckpt)).awaitTermination()
    streamed = S.read_fact_stream(spark, str(out), FHV)
    batch_rows = frame(first + second).withColumn(
        "ProcessMonth", F.expr("int(replace(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}', 0), '-', ''))")
    )
    batch = fhv_fact(clean_fhv(batch_rows, FHV), FHV)
    assert streamed.count() == batch.count() == 4
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_a_repeated_batch_replaces_itself_and_nulls_keep_their_place(spark, tmp_path):
    rows = [(202401, 5, 1, None), (202401, 5, None, 1), (202401, 5, 1, None)]
    batch = spark.createDataFrame(rows, "ProcessMonth int, PickupDay int, a int, b int").select("*", *S.row_prints(["a", "b"]))
    folder = str(tmp_path / "out")
    assert S.store_new_rows(batch, 0, folder).count() == 2
    more = batch.unionByName(batch.limit(1).withColumn("print", F.lit(5).cast("long")))
    for _ in range(2):
        assert S.store_new_rows(more, 1, folder).count() == 1
    assert spark.read.parquet(folder).count() == 3


def test_a_batch_reads_only_the_days_it_touches(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "out")

    def batch(days, first=0):
        rows = [(202401, day, i) for day in days for i in range(first, first + 20)]
        return spark.createDataFrame(rows, "ProcessMonth int, PickupDay int, a int").select("*", *S.row_prints(["PickupDay", "a"]))

    for number in range(8):
        assert S.store_new_rows(batch([number + 1]), number, folder).count() == 20
    read = []
    find = S.stored_batches
    monkeypatch.setattr(S, "stored_batches", lambda *args: read.append(find(*args)) or read[-1])
    assert S.store_new_rows(batch([7, 31], first=10), 8, folder).count() == 10 + 20
    assert list(read[0].values()) == [6]  # of eight batches, the one that stored the day
    assert spark.read.parquet(folder).count() == 8 * 20 + 30


def test_readers_never_see_half_a_result(spark, tmp_path):
    for batch_id in (9, 10):
        S.publish(spark.range(batch_id), str(tmp_path), batch_id)
    (tmp_path / "batch_id=11").mkdir()
    assert S.read_latest(spark, str(tmp_path)).count() == 10
