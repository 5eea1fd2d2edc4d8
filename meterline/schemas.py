"""Declared schemas of the landed inputs and the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

WAREHOUSE_DATABASE = "meterline"

# Header line of every for-hire landing file, as the feed writes it.
FHV_HEADER = (
    "Pickup_DateTime,DropOff_datetime,PUlocationID,DOlocationID,"
    "SR_Flag,Dispatching_base_number,Dispatching_base_num"
)

# For-hire landing files, bound by position.
FHV_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("Pickup_DateTime", T.TimestampNTZType()),
        T.StructField("DropOff_datetime", T.TimestampNTZType()),
        T.StructField("PUlocationID", T.IntegerType()),
        T.StructField("DOlocationID", T.IntegerType()),
        T.StructField("SR_Flag", T.IntegerType()),
        T.StructField("Dispatching_base_number", T.StringType()),
        T.StructField("Dispatching_base_num", T.StringType()),
    ]
)


def _fields(spec: str) -> T.StructType:
    types = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(), "ts": T.TimestampNTZType()}
    return T.StructType([T.StructField(name, types[kind]) for name, kind in (item.split(":") for item in spec.split())])


# Yellow landing CSV files (comma separated, header line), in file column order.
YELLOW_LANDING_SCHEMA = _fields(
    "VendorID:int tpep_pickup_datetime:ts tpep_dropoff_datetime:ts passenger_count:int trip_distance:double "
    "RatecodeID:int store_and_fwd_flag:string PULocationID:int DOLocationID:int payment_type:int "
    "fare_amount:double extra:double mta_tax:double tip_amount:double tolls_amount:double "
    "improvement_surcharge:double total_amount:double congestion_surcharge:double airport_fee:double"
)

# Green landing files (tab separated, header line), in file column order.
GREEN_LANDING_SCHEMA = _fields(
    "VendorID:int lpep_pickup_datetime:ts lpep_dropoff_datetime:ts store_and_fwd_flag:string RatecodeID:int "
    "PULocationID:int DOLocationID:int passenger_count:int trip_distance:double fare_amount:double extra:double "
    "mta_tax:double tip_amount:double tolls_amount:double ehail_fee:double improvement_surcharge:double "
    "total_amount:double payment_type:int trip_type:int congestion_surcharge:double"
)

# The zone lookup file (comma separated, header line).
ZONE_SCHEMA = _fields("LocationID:int Borough:string Zone:string service_zone:string")

_ADDRESS = T.StructType(
    [
        T.StructField("building", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ]
)
_GEO = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

# The same records as the source JSON spells its keys.
BASE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("License Number", T.StringType()),
        T.StructField("Entity Name", T.StringType()),
        T.StructField("Telephone Number", T.LongType()),
        T.StructField("SHL Endorsed", T.StringType()),
        T.StructField("Type of Base", T.StringType()),
        T.StructField(
            "Address",
            T.StructType(
                [
                    T.StructField("Building", T.StringType()),
                    T.StructField("Street", T.StringType()),
                    T.StructField("City", T.StringType()),
                    T.StructField("State", T.StringType()),
                    T.StructField("Postcode", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "GeoLocation",
            T.StructType(
                [
                    T.StructField("Latitude", T.StringType()),
                    T.StructField("Longitude", T.StringType()),
                    T.StructField("Location", T.StringType()),
                ]
            ),
        ),
    ]
)

RATE_CODE_SCHEMA = "RateCodeID bigint, RateCode string"
PAYMENT_TYPE_SCHEMA = "PaymentTypeID bigint, PaymentType string"
REJECT_SCHEMA = "source_path string, raw_record string, reason string"

METERED_FACT_COLUMNS = [
    ("VendorID", "int"),
    ("PassengerCount", "int"),
    ("TripDistance", "double"),
    ("PickupTime", "timestamp_ntz"),
    ("DropTime", "timestamp_ntz"),
    ("PickupLocationId", "int"),
    ("DropLocationId", "int"),
    ("TotalAmount", "double"),
    ("PaymentType", "int"),
    ("TripYear", "int"),
    ("TripMonth", "int"),
    ("TripDay", "int"),
    ("TripTimeInMinutes", "double"),
    ("TripType", "string"),
]

FHV_FACT_COLUMNS = [
    ("PickupTime", "timestamp_ntz"),
    ("DropTime", "timestamp_ntz"),
    ("PickupLocationId", "int"),
    ("DropLocationId", "int"),
    ("BaseLicenseNumber", "string"),
    ("TripYear", "int"),
    ("TripMonth", "int"),
    ("TripDay", "int"),
    ("TripTimeInMinutes", "double"),
    ("TripType", "string"),
]

BASE_DIMENSION_COLUMNS = [
    ("BaseLicenseNumber", "string"),
    ("EntityName", "string"),
    ("TelephoneNumber", "bigint"),
    ("ShlEndorsed", "string"),
    ("BaseType", "string"),
    ("AddressBuilding", "string"),
    ("AddressStreet", "string"),
    ("AddressCity", "string"),
    ("AddressState", "string"),
    ("AddressPostCode", "string"),
    ("GeoLocationLatitude", "string"),
    ("GeoLocationLongitude", "string"),
    ("GeoLocationLocation", "string"),
]

ZONE_DIMENSION_COLUMNS = [
    ("LocationID", "int"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
]

RATE_CODE_COLUMNS = [("RateCodeID", "bigint"), ("RateCode", "string")]
PAYMENT_TYPE_COLUMNS = [("PaymentTypeID", "bigint"), ("PaymentType", "string")]

# Every trip of a month with the names that its ids stand for.
TRIP_DETAIL_COLUMNS = [
    ("TaxiType", "string"),
    ("PickupTime", "timestamp_ntz"),
    ("DropTime", "timestamp_ntz"),
    ("PickupLocationId", "int"),
    ("PickupBorough", "string"),
    ("PickupZone", "string"),
    ("DropLocationId", "int"),
    ("DropBorough", "string"),
    ("DropZone", "string"),
    ("TripTimeInMinutes", "double"),
    ("TripType", "string"),
    ("TotalAmount", "double"),
    ("PaymentType", "int"),
    ("PaymentTypeName", "string"),
    ("BaseLicenseNumber", "string"),
    ("EntityName", "string"),
    ("BaseType", "string"),
]

# Stored layout of every warehouse table; facts add ProcessMonth int last.
WAREHOUSE_LAYOUT = {
    "DimTaxiZones": ZONE_DIMENSION_COLUMNS,
    "DimRateCodes": RATE_CODE_COLUMNS,
    "DimPaymentTypes": PAYMENT_TYPE_COLUMNS,
    "DimFHVBases": BASE_DIMENSION_COLUMNS,
    "FactYellowTaxiTripData": METERED_FACT_COLUMNS + [("ProcessMonth", "int")],
    "FactGreenTaxiTripData": METERED_FACT_COLUMNS + [("ProcessMonth", "int")],
    "FactFhvTaxiTripData": FHV_FACT_COLUMNS + [("ProcessMonth", "int")],
}


def ddl(columns) -> str:
    """``name type, ...`` DDL text for a column layout."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def names(columns) -> list[str]:
    return [name for name, _ in columns]
