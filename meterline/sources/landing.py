"""A landing folder as the source of a month's load: the files as they arrived, read in place."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FeedSpec
from meterline.months import Month, parse_months
from meterline.operators.dimensions import base_records_from_source_keys
from meterline.schemas import ZONE_SCHEMA
from meterline.sources.files import (
    metered_layout,
    read_base_documents,
    read_csv_declared,
    read_delimited,
    read_metered_landing,
)
from meterline.sources.lines import parse_fhv_lines, read_landed_lines


@dataclass(frozen=True)
class LandingFolder:
    """Trip files named for their month, and the lookup files beside them.

    The lookups are ``zones.csv``, ``rate_codes.json`` and ``payment_types.json``
    (an object per line) and ``dispatch_bases.json`` (one array).
    """

    path: str

    def trips(self, spark: SparkSession, feed: FeedSpec, months) -> DataFrame:
        """Raw rows of the feed's files of some months; files of other months are not opened."""
        files = [f"{self.path}/{feed.file_month_prefix(month)}*" for month in parse_months(months)]
        if feed.metered:
            return read_metered_landing(spark, files, feed)
        rows = parse_fhv_lines(read_landed_lines(spark, files))
        return rows.drop("line_no").withColumnRenamed("file_name", "source_file")

    def metered_schema_drift(self, spark: SparkSession, feed: FeedSpec, month) -> DataFrame:
        """Per column of a month's metered files: declared type, the type its values have, and values that break the declared one."""
        files, (schema, sep) = f"{self.path}/{feed.file_month_prefix(Month.parse(month))}*", metered_layout(feed)
        inferred = dict(read_delimited(spark, files, sep, infer=True).dtypes)
        texts = read_delimited(spark, files, sep)
        rows = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("declared_type"),
                F.lit(inferred.get(field.name)).alias("inferred_type"),
                F.col(f"{field.name}_filled").alias("filled"),
                (F.col(f"{field.name}_filled") - F.col(f"{field.name}_fitting")).alias("misfits"),
            )
            for field in schema.fields
            if field.name in texts.columns
        ]
        counts = [
            F.count(value).alias(f"{field.name}_{kind}")
            for field in schema.fields
            if field.name in texts.columns
            for kind, value in (("filled", F.col(field.name)), ("fitting", F.col(field.name).try_cast(field.dataType)))
        ]
        return texts.agg(*counts).select(F.lit(feed.label).alias("feed"), F.inline(F.array(*rows)))

    def lookup(self, spark: SparkSession, name: str) -> DataFrame:
        """The zone or the dispatch-base lookup, in the columns of the landed tables."""
        if name == "zones":
            return read_csv_declared(spark, f"{self.path}/zones.csv", ZONE_SCHEMA)
        return base_records_from_source_keys(read_base_documents(spark, f"{self.path}/{name}.json").drop("file_name"))

    def lines(self, spark: SparkSession, file_name: str) -> DataFrame:
        """Text lines of one lookup file."""
        return read_landed_lines(spark, f"{self.path}/{file_name}").where(F.col("file_name") == file_name)
