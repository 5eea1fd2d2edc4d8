"""The four warehouse dimensions: zones, rate codes, payment types and dispatch bases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.schemas import PAYMENT_TYPE_SCHEMA, RATE_CODE_SCHEMA
from meterline.sources.records import json_lines_drop_malformed, json_lines_permissive


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup unchanged: repeated ids, nulls and text stay as they are."""
    return zones.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def rate_code_dimension(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rate codes from JSON lines; malformed lines (bad syntax or a non-integer id) are dropped."""
    return json_lines_drop_malformed(lines, RATE_CODE_SCHEMA, line_col)


def payment_type_dimension(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Payment types from JSON lines; every non-blank line gives a row, missing keys give null."""
    return json_lines_permissive(lines, PAYMENT_TYPE_SCHEMA, line_col).drop("_corrupt_record")


def base_dimension(bases: DataFrame, carry=()) -> DataFrame:
    """Flatten nested base records to the 13-column dimension, no deduplication.

    A null ``address`` or ``geo_location`` gives null in each of its fields;
    text is kept verbatim. ``carry`` names columns kept in front (such as the
    source file).
    """
    return bases.select(
        *carry,
        F.col("license_number").alias("BaseLicenseNumber"),
        F.col("entity_name").alias("EntityName"),
        F.col("telephone_number").cast("bigint").alias("TelephoneNumber"),
        F.col("shl_endorsed").alias("ShlEndorsed"),
        F.col("type_of_base").alias("BaseType"),
        F.col("address.building").alias("AddressBuilding"),
        F.col("address.street").alias("AddressStreet"),
        F.col("address.city").alias("AddressCity"),
        F.col("address.state").alias("AddressState"),
        F.col("address.postcode").alias("AddressPostCode"),
        F.col("geo_location.latitude").alias("GeoLocationLatitude"),
        F.col("geo_location.longitude").alias("GeoLocationLongitude"),
        F.col("geo_location.location").alias("GeoLocationLocation"),
    )


def base_records_from_source_keys(records: DataFrame) -> DataFrame:
    """Rename base records read with the source JSON keys to the snake-case layout."""
    return records.select(
        F.col("`License Number`").alias("license_number"),
        F.col("`Entity Name`").alias("entity_name"),
        F.col("`Telephone Number`").alias("telephone_number"),
        F.col("`SHL Endorsed`").alias("shl_endorsed"),
        F.col("`Type of Base`").alias("type_of_base"),
        F.when(
            F.col("Address").isNotNull(),
            F.struct(
                F.col("Address.Building").alias("building"),
                F.col("Address.Street").alias("street"),
                F.col("Address.City").alias("city"),
                F.col("Address.State").alias("state"),
                F.col("Address.Postcode").alias("postcode"),
            ),
        ).alias("address"),
        F.when(
            F.col("GeoLocation").isNotNull(),
            F.struct(
                F.col("GeoLocation.Latitude").alias("latitude"),
                F.col("GeoLocation.Longitude").alias("longitude"),
                F.col("GeoLocation.Location").alias("location"),
            ),
        ).alias("geo_location"),
        *[c for c in records.columns if c == "file_name"],
    )
