"""Jobs over landed text: for-hire landing lines and the lookup files.

The tables folder carries landed files as line tables (``fhv_lines``,
``lookup_lines``: file_name, line_no, line), the same shape
``sources.lines.read_landed_lines`` gives for a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schemas import BASE_JSON_SCHEMA, PAYMENT_TYPE_SCHEMA, RATE_CODE_SCHEMA
from meterline.sources import lines as L
from meterline.sources.json_types import json_documents, json_types
from meterline.sources.quarantine import quarantine_fhv_lines, quarantine_json_lines, read_rejects
from meterline.sources.records import csv_lines_permissive, json_lines_permissive
from meterline.sources.tables import lines_of_file, read_table
from meterline.workspace import new_run_id, run_folder

RATE_CODES_JSON = "rate_codes.json"
RATE_CODES_CSV = "rate_codes.csv"
PAYMENT_TYPES_JSON = "payment_types.json"
#: Declared layout of the lookup files, by name.
LOOKUP_SCHEMAS = {
    RATE_CODES_JSON: RATE_CODE_SCHEMA,
    PAYMENT_TYPES_JSON: PAYMENT_TYPE_SCHEMA,
    "bases_extra.json": BASE_JSON_SCHEMA,
    "bases_broken.json": BASE_JSON_SCHEMA,
}


def fhv_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All for-hire landing lines as one typed table, header skipped per file, bad fields null."""
    return L.parse_fhv_lines(read_table(spark, tables_dir, "fhv_lines"))


def fhv_csv_quarantine(spark: SparkSession, tables_dir: str, reject_root: str | None = None) -> DataFrame:
    """Strictly parsed for-hire rows; rejected lines stored with a reason under a folder of this run."""
    folder = f"{reject_root.rstrip('/')}/run_id={new_run_id('reject')}" if reject_root else run_folder(spark, "fhv_csv_quarantine")
    accepted, _ = quarantine_fhv_lines(spark, read_table(spark, tables_dir, "fhv_lines"), folder)
    return accepted


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file (for-hire and lookup files) with line count and byte size."""
    lines = read_table(spark, tables_dir, "fhv_lines").unionByName(read_table(spark, tables_dir, "lookup_lines"))
    return L.file_inventory(lines)


def raw_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header repeats, blank lines, carriage returns, byte-order marks and longest line per landed file."""
    lines = read_table(spark, tables_dir, "fhv_lines").unionByName(read_table(spark, tables_dir, "lookup_lines"))
    return L.raw_line_profile(lines)


def rate_code_json_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank rate-code JSON line, broken ones marked by their text in ``_corrupt_record``."""
    return json_lines_permissive(lines_of_file(spark, tables_dir, "lookup_lines", RATE_CODES_JSON), RATE_CODE_SCHEMA)


def rate_code_csv_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-code CSV rows as strings: short rows padded with null, long rows cut, quotes removed."""
    lines = lines_of_file(spark, tables_dir, "lookup_lines", RATE_CODES_CSV)
    return csv_lines_permissive(lines, "RateCodeID string, RateCode string")


def lookup_json_quarantine(spark: SparkSession, tables_dir: str, reject_root: str | None = None) -> DataFrame:
    """Rate codes that fit the schema; the other lines go to a per-run reject folder."""
    root = reject_root or run_folder(spark, "lookup_json_quarantine")
    lines = lines_of_file(spark, tables_dir, "lookup_lines", RATE_CODES_JSON)
    accepted, _ = quarantine_json_lines(lines, RATE_CODE_SCHEMA, root)
    return accepted


def quarantine_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the rate-code quarantine once, then read back exactly that run's rejected records."""
    root = run_folder(spark, "quarantine_readback")
    lines = lines_of_file(spark, tables_dir, "lookup_lines", RATE_CODES_JSON)
    _, folder = quarantine_json_lines(lines, RATE_CODE_SCHEMA, root)
    return read_rejects(spark, folder)


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before a load: real column types of every landed for-hire file, and how many values break the declared ones."""
    return L.column_types_by_file(read_table(spark, tables_dir, "fhv_lines"))


def lookup_json_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before a load: every path of the JSON lookup files, its real type, and the values that break the declared one."""
    lines = read_table(spark, tables_dir, "lookup_lines").where(F.col("file_name").endswith(".json"))
    return json_types(json_documents(lines, [RATE_CODES_JSON, PAYMENT_TYPES_JSON]), LOOKUP_SCHEMAS)
