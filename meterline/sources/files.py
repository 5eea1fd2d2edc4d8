"""Landing-file readers and export writers, as thin names over Spark's file sources.

Declared schemas are preferred: inference costs an extra pass over the input
and can turn a column with one bad token into strings. ``_metadata.file_name``
is attached where the landing file matters downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schemas import BASE_JSON_SCHEMA, FHV_LANDING_SCHEMA, GREEN_LANDING_SCHEMA, YELLOW_LANDING_SCHEMA

# Timestamp layout of CSV exports: date, time and tenths of a second (truncated).
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def with_file_name(df: DataFrame, column: str = "source_file") -> DataFrame:
    return df.withColumn(column, F.col("_metadata.file_name"))


def read_csv_declared(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """CSV (a file, folder or glob) bound by position to a declared schema."""
    return spark.read.csv(path, schema=schema, header=header, mode="PERMISSIVE", escape='"', nullValue="\0")


def read_delimited(spark: SparkSession, path, sep: str = ",", infer: bool = False) -> DataFrame:
    """Delimited text with a header and no declared schema: every column a string, or typed by what its values are."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=infer, mode="PERMISSIVE", escape='"', nullValue="\0")


def read_fhv_landing(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """For-hire landing files with the declared seven-column schema and their file name."""
    return with_file_name(read_csv_declared(spark, path, FHV_LANDING_SCHEMA, header), "source_file")


def metered_layout(feed):
    """Declared schema and separator of a metered feed's landing files."""
    return (YELLOW_LANDING_SCHEMA, ",") if feed.label == "Yellow" else (GREEN_LANDING_SCHEMA, "\t")


def read_metered_landing(spark: SparkSession, path: str, feed) -> DataFrame:
    """Yellow (comma) or green (tab) landing files with their declared schema and file name.

    Declared types skip the inference pass and keep a stray token from
    turning a numeric column into strings: a bad field reads as null and the
    row stays. An empty field is null, a quoted empty one is empty text. Columns
    are those of the landed tables, so the fact builders apply unchanged.
    """
    schema, sep = metered_layout(feed)
    rows = spark.read.csv(path, schema=schema, header=True, sep=sep, mode="PERMISSIVE", escape='"', nullValue="\0")
    return with_file_name(rows, "source_file")


def read_json_lines(spark: SparkSession, path: str, schema=None, mode: str = "PERMISSIVE") -> DataFrame:
    """One JSON object per line; ``mode`` PERMISSIVE keeps broken lines, DROPMALFORMED drops them."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_documents(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Whole-file JSON documents (an array gives one row per element).

    A file that is not valid JSON gives a single row of nulls.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return with_file_name(reader.json(path), "file_name")


def read_base_documents(spark: SparkSession, path: str) -> DataFrame:
    """Dispatch-base JSON documents with the declared nested schema and their file name."""
    return read_json_documents(spark, path, BASE_JSON_SCHEMA)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, files: int | None = None, timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> None:
    """Overwrite ``path`` with CSV files that have a header line.

    ``files`` repartitions first so the export has that many part files; the
    repartition is a shuffle, which keeps the work before it parallel (a
    ``coalesce`` would pull it into as few tasks).
    """
    out = df if files is None else df.repartition(files)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema, timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> DataFrame:
    """Read back a CSV export with its declared types and timestamp layout."""
    return (
        spark.read.option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .schema(schema)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    """Overwrite ``path`` with Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
