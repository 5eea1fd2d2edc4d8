"""Readers, line parsers and quarantines on small files and lines built here (all made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.feeds import GREEN
from meterline.schemas import FHV_HEADER, RATE_CODE_SCHEMA
from meterline.sources import lines as L
from meterline.sources.files import read_base_documents, read_fhv_landing, read_json_documents, read_json_lines
from meterline.sources.landing import LandingFolder
from meterline.sources.quarantine import quarantine_fhv_lines, quarantine_json_lines, read_fhv_rejects, read_rejects
from meterline.sources.records import (
    csv_lines_permissive,
    json_lines_drop_malformed,
    json_lines_permissive,
    split_json_lines,
)
from meterline.operators.dimensions import base_dimension, base_records_from_source_keys, payment_type_dimension

BOM = "﻿"

RATE_CODE_LINES = [
    '{"RateCodeID": 1, "RateCode": "Standard"}',
    '{"RateCodeID": 2, "RateCode":',
    '{"RateCodeID": 6, "RateCode": "Shared"}',
    "   ",
    '{"RateCodeID": "seven", "RateCode": "Mistyped"}',
    "{RateCodeID: 8, RateCode: unquoted}",
    '{"RateCode": "no id"}',
    '{"RateCodeID": 5, "RateCode": "Café – night "}',
]


def _lines(spark, file_name, texts):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")


def test_json_permissive_keeps_every_non_blank_line(spark):
    rows = json_lines_permissive(_lines(spark, "rate_codes.json", RATE_CODE_LINES), RATE_CODE_SCHEMA).collect()
    assert len(rows) == 7
    corrupt = {r._corrupt_record for r in rows if r._corrupt_record is not None}
    assert corrupt == {RATE_CODE_LINES[1], RATE_CODE_LINES[4], RATE_CODE_LINES[5]}
    assert all(r.RateCodeID is None for r in rows if r._corrupt_record is not None)


def test_json_drop_malformed(spark):
    rows = json_lines_drop_malformed(_lines(spark, "rate_codes.json", RATE_CODE_LINES), RATE_CODE_SCHEMA).collect()
    assert sorted((r.RateCodeID is None, r.RateCodeID or 0, r.RateCode) for r in rows) == [
        (False, 1, "Standard"),
        (False, 5, "Café – night "),
        (False, 6, "Shared"),
        (True, 0, "no id"),
    ]


def test_file_reader_agrees_with_line_parser(spark, tmp_path):
    path = tmp_path / "rate_codes.json"
    path.write_text("\n".join(t for t in RATE_CODE_LINES if t.strip()) + "\n", encoding="utf-8")
    from_file = read_json_lines(spark, str(path), RATE_CODE_SCHEMA, mode="DROPMALFORMED").collect()
    from_lines = json_lines_drop_malformed(_lines(spark, "rate_codes.json", RATE_CODE_LINES), RATE_CODE_SCHEMA).collect()
    assert sorted(map(tuple, from_file), key=repr) == sorted(map(tuple, from_lines), key=repr)


def test_payment_types_keep_repeats(spark):
    lines = _lines(spark, "payment_types.json", ['{"PaymentTypeID": 2, "PaymentType": "Cash"}', '{"PaymentTypeID": 2, "PaymentType": "cash"}', "", '{"PaymentType": "x"}'])
    assert sorted(map(tuple, payment_type_dimension(lines).collect()), key=repr) == sorted(
        [(2, "Cash"), (2, "cash"), (None, "x")], key=repr
    )


def test_quarantine_accounts_for_every_line(spark, tmp_path):
    lines = _lines(spark, "rate_codes.json", RATE_CODE_LINES)
    accepted, folder = quarantine_json_lines(lines, RATE_CODE_SCHEMA, str(tmp_path / "rejects"))
    rejected = read_rejects(spark, folder).collect()
    assert accepted.count() == 4 and len(rejected) == 3
    assert {r.raw_record for r in rejected} == {RATE_CODE_LINES[1], RATE_CODE_LINES[4], RATE_CODE_LINES[5]}
    assert all(r.reason and r.source_path == "rate_codes.json" for r in rejected)
    _, second = quarantine_json_lines(lines, RATE_CODE_SCHEMA, str(tmp_path / "rejects"))
    assert second != folder and read_rejects(spark, folder).count() == 3


def test_csv_permissive_pads_and_cuts(spark):
    lines = _lines(spark, "rate_codes.csv", ["RateCodeID,RateCode", "1,Standard", "2", "6,Shared,surplus", '5,"Negotiated, fare"', "", "x7,Bad id\r"])
    rows = csv_lines_permissive(lines, "RateCodeID string, RateCode string").collect()
    assert [tuple(r) for r in rows] == [("1", "Standard"), ("2", None), ("6", "Shared"), ("5", "Negotiated, fare"), ("x7", "Bad id")]


FHV_LINES = [
    BOM + FHV_HEADER,
    "2024-02-07 22:52:28,2024-02-07 22:59:35,220,1,,B50014,",
    "2024-02-03 18:44:10,2024-02-03 18:52:36,2,119,1,B50613,B50613\r",
    "",
    FHV_HEADER,
    "2024-02-30 10:00:00,2024-02-03 18:52:36,2,119,,B1,",
    "2024-02-03 18:44:10,2024-02-03 18:52:36,12.0,119,,B1,",
    "2024-02-03 18:44:10,2024-02-03 18:52:36,2,119",
    "2024-02-03 18:44:10,2024-02-03 18:52:36,2,119,,B1,,extra",
    '2024-01-20 07:08:39,2024-01-20 07:16:05,138,228,1,B50007,"B50007, annex"',
    "ÿjunk línea " * 200,
    "   ",
]


def test_classify_fhv_lines(spark):
    classified = L.classify_fhv_lines(_lines(spark, "fhv_tripdata_2024-02_001.csv", FHV_LINES))
    outcome = {r.line_no: r.outcome for r in classified.collect()}
    assert outcome == {
        1: "header", 2: "accepted", 3: "accepted", 4: "empty", 5: "header", 6: "rejected", 7: "rejected",
        8: "rejected", 9: "rejected", 10: "accepted", 11: "rejected", 12: "rejected",
    }
    accepted = {r.line_no: r for r in L.accepted_fhv_rows(classified).collect()}
    assert accepted[3].Dispatching_base_num == "B50613" and accepted[3].SR_Flag == 1
    assert accepted[10].Dispatching_base_num == "B50007, annex"
    assert accepted[2].Pickup_DateTime == dt.datetime(2024, 2, 7, 22, 52, 28) and accepted[2].SR_Flag is None


def test_selecting_an_outcome_parses_each_line_once(spark):
    lines = _lines(spark, "fhv_tripdata_2024-02_001.csv", FHV_LINES)
    kept = L.classify_fhv_lines(lines).where(F.col("outcome").isin("accepted", "rejected"))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1


def test_tolerant_parse_keeps_good_fields(spark):
    rows = {r.line_no: r for r in L.parse_fhv_lines(_lines(spark, "f.csv", FHV_LINES)).collect()}
    assert 1 not in rows and 4 not in rows and 5 in rows
    assert rows[6].Pickup_DateTime is None and rows[6].PUlocationID == 2
    assert rows[7].PUlocationID is None and rows[7].DOlocationID == 119
    assert rows[8].SR_Flag is None and rows[8].Dispatching_base_number is None
    assert rows[9].Dispatching_base_num is None and rows[9].Dispatching_base_number == "B1"
    assert rows[3].Dispatching_base_num == "B50613"


def test_fhv_quarantine_store(spark, tmp_path):
    lines = _lines(spark, "fhv_tripdata_2024-02_001.csv", FHV_LINES)
    accepted, _ = quarantine_fhv_lines(spark, lines, str(tmp_path / "q"))
    rejects = read_fhv_rejects(spark, str(tmp_path / "q"))
    assert accepted.count() == 3 and rejects.count() == 6
    assert accepted.count() + rejects.count() + 2 + 1 == len(FHV_LINES)
    assert all(r.reason for r in rejects.collect())


def test_inventory_and_profile(spark):
    lines = _lines(spark, "f.csv", FHV_LINES)
    inv = L.file_inventory(lines).first()
    assert inv.lines == len(FHV_LINES)
    assert inv.bytes == sum(len(t.encode("utf-8")) + 1 for t in FHV_LINES)
    prof = L.raw_line_profile(lines).first()
    assert (prof.header_lines, prof.blank_lines, prof.cr_lines, prof.bom_lines) == (2, 2, 1, 1)
    assert prof.longest_line == len(FHV_LINES[10])


def test_landing_reader_header_option(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "fhv_tripdata_2024-01_001.csv").write_text(
        FHV_HEADER + "\n2024-01-07 08:00:00,2024-01-07 08:20:00,3,1,1,B00001,\n2024-01-07 09:00:00,2024-01-07 09:05:29,1,2,,B00001,\n2024-01-07 10:00:00,2024-01-07 10:10:00,,2,1,B00001,\n"
    )
    (folder / "fhv_tripdata_2024-01_002.csv").write_text(
        FHV_HEADER + "\n2024-01-07 08:00:00,2024-01-07 08:20:00,3,1,1,B00001,\n2024-01-08 08:00:00,2024-01-08 08:07:00,1,3,2,B00002,\n"
        "2024-01-08 09:00:00,2024-01-08 09:30:00,1,3,1,B99999,\n2024-01-08 10:00:00,,2,3,,B00002,\n"
    )
    pattern = str(folder / "fhv_tripdata_*.csv")
    assert read_fhv_landing(spark, pattern, header=True).count() == 7
    assert read_fhv_landing(spark, pattern, header=False).count() == 9
    files = {r.source_file for r in read_fhv_landing(spark, pattern).collect()}
    assert files == {"fhv_tripdata_2024-01_001.csv", "fhv_tripdata_2024-01_002.csv"}


def test_read_landed_lines_round_trip(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    texts = ["a,b", "", "c\r", "last"]
    (folder / "one.csv").write_bytes(("\n".join(texts) + "\n").encode("utf-8"))
    rows = L.read_landed_lines(spark, str(folder)).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [("one.csv", i + 1, t) for i, t in enumerate(texts)]


def test_whole_file_base_documents(spark, tmp_path):
    folder = tmp_path / "bases"
    folder.mkdir()
    (folder / "bases_extra.json").write_text(
        '[\n {"License Number": "B1", "Entity Name": "One", "Telephone Number": 2125550142,\n'
        '  "Address": {"Building": "12", "City": "Torwes City", "Postcode": "10999"}},\n'
        ' {"License Number": "B2", "Type of Base": "Black Car"}\n]\n'
    )
    (folder / "bases_broken.json").write_text('[\n {"License Number": "B3", "Entity Name": "Broken",}\n]\n')
    records = base_records_from_source_keys(read_base_documents(spark, os.path.join(str(folder), "*.json")))
    rows = base_dimension(records, carry=["file_name"]).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    assert len(by_file["bases_extra.json"]) == 2 and len(by_file["bases_broken.json"]) == 1
    broken = by_file["bases_broken.json"][0]
    assert all(v is None for k, v in broken.asDict().items() if k != "file_name")
    one = [r for r in by_file["bases_extra.json"] if r.BaseLicenseNumber == "B1"][0]
    assert (one.AddressCity, one.AddressStreet, one.TelephoneNumber) == ("Torwes City", None, 2125550142)
    two = [r for r in by_file["bases_extra.json"] if r.BaseLicenseNumber == "B2"][0]
    assert two.AddressCity is None and two.BaseType == "Black Car"


def test_base_dimension_null_struct(spark):
    bases = spark.createDataFrame(
        [("B1 ", None, None, None, "livery ", None, None)],
        "license_number string, entity_name string, telephone_number bigint, shl_endorsed string, type_of_base string, "
        "address struct<building:string,street:string,city:string,state:string,postcode:string>, "
        "geo_location struct<latitude:string,longitude:string,location:string>",
    )
    row = base_dimension(bases).first()
    assert row.BaseLicenseNumber == "B1 " and row.BaseType == "livery " and row.AddressCity is None
    assert len(base_dimension(bases).columns) == 13


def test_line_numbers_across_many_splits(spark, tmp_path):
    import random

    folder = tmp_path / "split"
    folder.mkdir()
    rng = random.Random(3)
    expected = []
    for f in range(4):
        texts = []
        for i in range(rng.randrange(5, 120)):
            kind = rng.random()
            texts.append("" if kind < 0.1 else f"row {i} with cr\r" if kind < 0.2 else BOM + "bom" if kind < 0.25 else "x" * rng.randrange(100, 900) if kind < 0.3 else f"2024-02-01 10:00:00,a,b,{i}")
        name = f"file_{f}.csv"
        (folder / name).write_bytes(("\n".join(texts) + ("\n" if f % 2 else "")).encode("utf-8"))
        expected += [(name, i + 1, t) for i, t in enumerate(texts)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        from pyspark.sql import functions as F

        assert spark.read.text(str(folder)).select(F.spark_partition_id()).distinct().count() > 4
        got = sorted((r.file_name, r.line_no, r.line) for r in L.read_landed_lines(spark, str(folder)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(expected)


def test_metered_landing_files_feed_the_fact(spark, small_tables, tmp_path):
    from meterline.feeds import GREEN, YELLOW
    from meterline.plans.facts import feed_fact
    from meterline.sources.files import read_metered_landing
    from meterline.sources.tables import read_table

    for feed, sep, name in ((YELLOW, ",", "yellow_tripdata_2024-02.csv"), (GREEN, "\t", "green_tripdata_2024-02.csv")):
        rows = read_table(spark, small_tables, feed.table).where(F.col("source_file") == name).drop("source_file")
        folder = tmp_path / feed.table
        rows.coalesce(1).write.option("header", True).option("sep", sep).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(str(folder / "_written"))
        part = next((folder / "_written").glob("part-*.csv"))
        text = part.read_text(encoding="utf-8").splitlines()
        # One made-up broken row: a non-numeric passenger count must read as null, not fail the load.
        broken = text[1].split(sep)
        broken[[c for c in rows.columns].index("passenger_count")] = "two"
        landing = folder / "landing"
        landing.mkdir()
        (landing / name).write_text("\n".join(text + [sep.join(broken)]) + "\n", encoding="utf-8")
        landed = read_metered_landing(spark, str(landing), feed)
        assert landed.where(F.col("passenger_count").isNull()).count() >= 1
        from meterline.operators.cleaning import clean_metered
        from meterline.operators.conform import metered_fact

        from_files = metered_fact(clean_metered(landed.withColumn("ProcessMonth", F.lit(202402)), feed), feed)
        from_table = feed_fact(spark, small_tables, feed, "2024-02")
        assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0


@pytest.mark.parametrize(
    "line, kept, typed",
    [
        ('{"RateCodeID": 4, "RateCode": "x"}', True, True),
        ('{"RateCode": null}', True, True),
        ('{"RateCodeID": 4, "RateCode": 7}', True, False),
        ('{"RateCodeID": 4, "RateCode": "x"} junk', False, False),
        ('{"RateCodeID": 4, "RateCode": "x"}]', False, False),
        ('{"RateCodeID": 4, "RateCode": "x"}] junk [', False, False),
        ('{"RateCodeID": 4, "RateCode": "x"},"y"]', False, False),
        ('{"RateCodeID": 4} {"RateCodeID": 5}', False, False),
        ('{"RateCodeID": 4}, {"RateCodeID": 5}', False, False),
        ("{'RateCodeID': 4, 'RateCode': 'x'}", False, False),
        ('{"RateCodeID": "seven"}', False, False),
        ("[]", False, False),
        ("4", False, False),
    ],
)
def test_a_json_line_is_one_object_with_fitting_fields(spark, line, kept, typed):
    row = json_lines_permissive(_lines(spark, "x", [line]), RATE_CODE_SCHEMA).first()
    assert row["_corrupt_record"] == (None if kept else line)
    assert kept or row["RateCodeID"] is None
    assert split_json_lines(_lines(spark, "x", [line]), RATE_CODE_SCHEMA).first()["accepted"] == typed


@pytest.mark.parametrize(
    "ending, outcome, texts",
    [
        ('"B\\",x', "accepted", ("B\\", "x")),
        ('"a ""q"" b",x', "accepted", ('a "q" b', "x")),
        ('a"b,c"d', "accepted", ('a"b', 'c"d')),
        ('"a,b",', "accepted", ("a,b", None)),
        ('a,"b,c', "rejected", None),
        ("a,b,c", "rejected", None),
        ("a", "rejected", None),
    ],
)
def test_csv_lines_are_split_once_and_strictly(spark, ending, outcome, texts):
    line = "2024-02-01 10:00:00,2024-02-01 10:05:00,1,2,," + ending
    row = L.classify_fhv_lines(_lines(spark, "x", [line])).first()
    assert row["outcome"] == outcome
    if texts:
        assert (row["Dispatching_base_number"], row["Dispatching_base_num"]) == texts


def test_files_of_one_name_are_numbered_apart(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.csv").write_text("header\nfirst\nsecond\n")
    rows = L.read_landed_lines(spark, str(tmp_path / "*")).collect()
    assert sorted((r["line_no"], r["line"]) for r in rows) == [(1, "header")] * 2 + [(2, "first")] * 2 + [(3, "second")] * 2


def test_metered_files_show_their_real_types(spark, tmp_path):
    (tmp_path / "green_tripdata_2024-02.csv").write_text(
        "VendorID\tlpep_pickup_datetime\tstore_and_fwd_flag\ttrip_distance\n"
        "1\t2024-02-01 10:00:00\tN\t1.5\n2\tsoon\t\"\"\t\n"
    )
    found = LandingFolder(str(tmp_path)).metered_schema_drift(spark, GREEN, "2024-02").collect()
    assert {row["column_name"]: (row["inferred_type"], row["filled"], row["misfits"]) for row in found} == {
        "VendorID": ("int", 2, 0),
        "lpep_pickup_datetime": ("string", 2, 1),
        "store_and_fwd_flag": ("string", 2, 0),
        "trip_distance": ("double", 1, 0),
    }


def test_json_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"a": 1, "b": "x"}\n{"a": 2}\n')
    (tmp_path / "array.json").write_text('[{"a": 1.5},\n {"a": null}]')
    lines, documents = read_json_lines(spark, str(tmp_path / "lines.json")), read_json_documents(spark, str(tmp_path / "array.json"))
    assert lines.dtypes == [("a", "bigint"), ("b", "string")] and lines.count() == 2
    assert documents.dtypes[0] == ("a", "double") and documents.count() == 2
