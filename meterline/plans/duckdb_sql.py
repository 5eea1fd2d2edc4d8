"""Reference SQL for DuckDB over the same tables, registered as views under their names.

Each constant states, in plain SQL, what one job returns with its default
parameters (month 2024-02, months 2024-01 to 2024-03), and the tests compare
the Spark job with it. Types are cast to Spark's: DuckDB's ``year()`` is a
BIGINT and its integer ``sum()`` a HUGEINT. Durations use
``round(date_diff('second', a, b) / 60) + 0.0``: whole-second boundaries
crossed, rounded half away from zero, and ``+ 0.0`` turns -0.0 into 0.0.
"""

from __future__ import annotations

MONTH = "2024-02"
# Header line of the for-hire landing files.
FHV_HEADER_TEXT = "Pickup_DateTime,DropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Dispatching_base_number,Dispatching_base_num"
MONTHS = ("2024-01", "2024-02", "2024-03")


def _process_month(column: str = "source_file") -> str:
    return f"CAST(replace(regexp_extract({column}, '\\d{{4}}-\\d{{2}}', 0), '-', '') AS INTEGER)"


def _month_filter(prefix: str, months) -> str:
    return "(" + " OR ".join(f"starts_with(source_file, '{prefix}{m}')" for m in months) + ")"


def _metered_fact(table: str, prefix: str, time_prefix: str, months) -> str:
    pick, drop = f"{time_prefix}_pickup_datetime", f"{time_prefix}_dropoff_datetime"
    return f"""
    SELECT CAST(VendorID AS INTEGER) AS VendorID, CAST(passenger_count AS INTEGER) AS PassengerCount,
           CAST(trip_distance AS DOUBLE) AS TripDistance, {pick} AS PickupTime, {drop} AS DropTime,
           CAST(PULocationID AS INTEGER) AS PickupLocationId, CAST(DOLocationID AS INTEGER) AS DropLocationId,
           CAST(total_amount AS DOUBLE) AS TotalAmount, CAST(payment_type AS INTEGER) AS PaymentType,
           CAST(year({pick}) AS INTEGER) AS TripYear, CAST(month({pick}) AS INTEGER) AS TripMonth,
           CAST(day({pick}) AS INTEGER) AS TripDay,
           round(date_diff('second', {pick}, {drop}) / 60) + 0.0 AS TripTimeInMinutes,
           CASE WHEN RatecodeID = 6 THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType,
           ProcessMonth
    FROM (
        SELECT DISTINCT * REPLACE (coalesce(payment_type, 5) AS payment_type, coalesce(RatecodeID, 1) AS RatecodeID)
        FROM (SELECT * EXCLUDE (source_file), {_process_month()} AS ProcessMonth FROM {table}
              WHERE {_month_filter(prefix, months)})
        WHERE passenger_count > 0 AND trip_distance > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    )"""


def _fhv_fact(months) -> str:
    return f"""
    SELECT Pickup_DateTime AS PickupTime, DropOff_datetime AS DropTime,
           CAST(PUlocationID AS INTEGER) AS PickupLocationId, CAST(DOlocationID AS INTEGER) AS DropLocationId,
           Dispatching_base_number AS BaseLicenseNumber,
           CAST(year(Pickup_DateTime) AS INTEGER) AS TripYear, CAST(month(Pickup_DateTime) AS INTEGER) AS TripMonth,
           CAST(day(Pickup_DateTime) AS INTEGER) AS TripDay,
           round(date_diff('second', Pickup_DateTime, DropOff_datetime) / 60) + 0.0 AS TripTimeInMinutes,
           CASE WHEN SR_Flag = 1 THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType,
           ProcessMonth
    FROM (
        SELECT DISTINCT * FROM (SELECT * EXCLUDE (source_file), {_process_month()} AS ProcessMonth FROM fhv_trips
                                WHERE {_month_filter('fhv_tripdata_', months)})
        WHERE PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL
    )"""


BASE_DIMENSION_SQL = """
SELECT license_number AS BaseLicenseNumber, entity_name AS EntityName, CAST(telephone_number AS BIGINT) AS TelephoneNumber,
       shl_endorsed AS ShlEndorsed, type_of_base AS BaseType,
       address.building AS AddressBuilding, address.street AS AddressStreet, address.city AS AddressCity,
       address.state AS AddressState, address.postcode AS AddressPostCode,
       geo_location.latitude AS GeoLocationLatitude, geo_location.longitude AS GeoLocationLongitude,
       geo_location.location AS GeoLocationLocation
FROM dispatch_bases"""

ZONE_DIMENSION_SQL = "SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM zones"

YELLOW_FACT_SQL = _metered_fact("yellow_trips", "yellow_tripdata_", "tpep", [MONTH])
GREEN_FACT_SQL = _metered_fact("green_trips", "green_tripdata_", "lpep", [MONTH])
FHV_FACT_SQL = _fhv_fact([MONTH])


def facts_cte(months) -> str:
    """Common table expressions yellow, green, fhv, bases, enriched and facts for the given months."""
    return f"""
    yellow AS ({_metered_fact('yellow_trips', 'yellow_tripdata_', 'tpep', months)}),
    green AS ({_metered_fact('green_trips', 'green_tripdata_', 'lpep', months)}),
    fhv AS ({_fhv_fact(months)}),
    bases AS ({BASE_DIMENSION_SQL}),
    enriched AS (
        SELECT f.BaseLicenseNumber, f.PickupTime, f.DropTime, f.PickupLocationId, f.DropLocationId, f.TripYear,
               f.TripMonth, f.TripDay, f.TripTimeInMinutes, f.TripType, b.BaseType, b.AddressBuilding, b.AddressStreet,
               b.AddressCity, b.AddressState, b.AddressPostCode, f.ProcessMonth
        FROM fhv f JOIN bases b ON f.BaseLicenseNumber = b.BaseLicenseNumber),
    facts AS (
        SELECT 'Yellow' AS TaxiType, PickupTime, DropTime, PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay,
               TripTimeInMinutes, TripType, ProcessMonth FROM yellow
        UNION ALL
        SELECT 'Green', PickupTime, DropTime, PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay,
               TripTimeInMinutes, TripType, ProcessMonth FROM green
        UNION ALL
        SELECT 'FHV', PickupTime, DropTime, PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay,
               TripTimeInMinutes, TripType, ProcessMonth FROM fhv)"""


_ONE = facts_cte([MONTH])
_ALL = facts_cte(MONTHS)

FHV_ENRICHED_TRIPS_SQL = f"WITH {_ONE} SELECT * EXCLUDE (ProcessMonth) FROM enriched"

TRIP_TIME_BY_BASE_SQL = f"""WITH {_ONE}
SELECT AddressCity, BaseType, CAST(sum(TripTimeInMinutes) AS DOUBLE) AS TotalTripTime FROM enriched
WHERE PickupTime >= TIMESTAMP '2024-02-01 00:00:00' AND DropTime < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY AddressCity, BaseType ORDER BY AddressCity NULLS FIRST, BaseType NULLS FIRST"""

MERGED_METERED_TRIPS_SQL = f"""WITH {_ONE}
SELECT 'Green' AS TaxiType, PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes, TripType FROM green
UNION
SELECT 'Yellow', PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes, TripType FROM yellow"""

MERGED_TRIP_OVERLAP_SQL = f"""WITH {_ONE},
rows AS (SELECT 'Green' AS TaxiType, PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes, TripType FROM green
         UNION ALL
         SELECT 'Yellow', PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes, TripType FROM yellow)
SELECT TaxiType, count(*) AS all_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rows r2 WHERE r2.TaxiType = rows.TaxiType)) AS distinct_rows
FROM rows GROUP BY TaxiType"""

SHARED_TRIPS_BY_BOROUGH_SQL = f"""WITH {_ONE},
shared AS (SELECT 'Green' AS TaxiType, PickupLocationId FROM green WHERE TripType = 'SharedTrip'
           UNION ALL SELECT 'Yellow', PickupLocationId FROM yellow WHERE TripType = 'SharedTrip'
           UNION ALL SELECT BaseType, PickupLocationId FROM enriched WHERE TripType = 'SharedTrip')
SELECT z.Borough, s.TaxiType, count(*) AS TotalSharedTrips
FROM zones z LEFT JOIN shared s ON s.PickupLocationId = z.LocationID
GROUP BY z.Borough, s.TaxiType ORDER BY z.Borough NULLS FIRST, s.TaxiType NULLS FIRST"""

TRIP_DURATION_PROFILE_SQL = f"""WITH {_ONE}
SELECT TaxiType, count(*) AS trips, count(*) FILTER (WHERE TripTimeInMinutes IS NULL) AS null_minutes,
       count(*) FILTER (WHERE TripTimeInMinutes < 0) AS negative_minutes,
       count(*) FILTER (WHERE TripTimeInMinutes = 0) AS zero_minutes,
       count(*) FILTER (WHERE TripTimeInMinutes > 1440) AS over_day,
       min(TripTimeInMinutes) AS min_minutes, max(TripTimeInMinutes) AS max_minutes
FROM facts GROUP BY TaxiType"""

TRIP_COUNTS_BY_DAY_SQL = f"""WITH {_ONE}
SELECT TaxiType, TripYear, TripMonth, TripDay, count(*) AS trips,
       count(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_trips, sum(TripTimeInMinutes) AS trip_minutes
FROM facts GROUP BY ALL"""

TRIP_TIME_BY_PICKUP_ZONE_SQL = f"""WITH {_ONE}
SELECT TaxiType, PickupLocationId, count(*) AS trips, avg(TripTimeInMinutes) AS mean_minutes FROM facts GROUP BY ALL"""

HOURLY_PICKUPS_BY_ZONE_SQL = f"""WITH {_ONE}
SELECT PickupLocationId, CAST(hour(PickupTime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       count(*) FILTER (WHERE TaxiType = 'Yellow') AS yellow_trips, count(*) FILTER (WHERE TaxiType = 'Green') AS green_trips,
       count(*) FILTER (WHERE TaxiType = 'FHV') AS fhv_trips
FROM facts GROUP BY ALL"""

SHARED_TRIP_SHARE_BY_MONTH_SQL = f"""WITH {_ALL}
SELECT TaxiType, ProcessMonth, count(*) AS trips, count(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_trips,
       (count(*) FILTER (WHERE TripType = 'SharedTrip')) / count(*) AS share
FROM facts GROUP BY ALL"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""WITH {_ALL}
SELECT TaxiType, VendorID, ProcessMonth, count(*) AS trips,
       CAST(sum(CAST(TotalAmount AS DECIMAL(38, 10))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(TripDistance AS DECIMAL(38, 10))) AS DOUBLE) / count(TripDistance) AS mean_distance
FROM (SELECT 'Yellow' AS TaxiType, * FROM yellow UNION ALL SELECT 'Green', * FROM green) GROUP BY ALL"""

UNKNOWN_ZONE_TRIPS_SQL = f"""WITH {_ONE},
roles AS (SELECT TaxiType, 'pickup' AS role, PickupLocationId AS LocationID FROM facts
          UNION ALL SELECT TaxiType, 'dropoff', DropLocationId FROM facts)
SELECT TaxiType, role, LocationID, count(*) AS trips FROM roles
WHERE LocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL) GROUP BY ALL"""

BOROUGH_FLOW_MATRIX_SQL = f"""WITH {_ONE},
zb AS (SELECT DISTINCT LocationID, Borough FROM zones)
SELECT f.TaxiType, p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips
FROM facts f LEFT JOIN zb p ON f.PickupLocationId = p.LocationID LEFT JOIN zb d ON f.DropLocationId = d.LocationID
GROUP BY ALL"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = f"""WITH {_ONE},
zb AS (SELECT DISTINCT LocationID, Borough FROM zones),
per_zone AS (SELECT PickupLocationId, count(*) AS trips FROM facts GROUP BY 1),
ranked AS (SELECT zb.Borough, zb.LocationID, per_zone.trips,
                  row_number() OVER (PARTITION BY zb.Borough ORDER BY per_zone.trips DESC, zb.LocationID) AS rank
           FROM per_zone JOIN zb ON per_zone.PickupLocationId = zb.LocationID)
SELECT Borough, CAST(rank AS INTEGER) AS rank, CAST(LocationID AS INTEGER) AS LocationID, trips FROM ranked WHERE rank <= 5"""

BASE_MONTHLY_ACTIVITY_SQL = f"""WITH {_ALL}
SELECT BaseLicenseNumber, ProcessMonth, count(*) AS trips, count(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_trips,
       sum(TripTimeInMinutes) AS trip_minutes
FROM enriched GROUP BY ALL"""

BASES_WITHOUT_TRIPS_SQL = f"""WITH {_ONE}
SELECT DISTINCT BaseLicenseNumber FROM bases
WHERE BaseLicenseNumber NOT IN (SELECT BaseLicenseNumber FROM fhv WHERE BaseLicenseNumber IS NOT NULL)"""

UNMATCHED_FHV_BASES_SQL = f"""WITH {_ONE},
licences AS (SELECT DISTINCT BaseLicenseNumber FROM bases),
normalised AS (SELECT DISTINCT upper(regexp_replace(BaseLicenseNumber, '^\\s+|\\s+$', '', 'g')) AS n FROM licences)
SELECT BaseLicenseNumber, count(*) AS trips,
       upper(regexp_replace(BaseLicenseNumber, '^\\s+|\\s+$', '', 'g')) IN (SELECT n FROM normalised WHERE n IS NOT NULL) AS near_match
FROM fhv WHERE BaseLicenseNumber NOT IN (SELECT BaseLicenseNumber FROM licences WHERE BaseLicenseNumber IS NOT NULL)
GROUP BY BaseLicenseNumber"""

DUPLICATE_BASE_LICENCES_SQL = f"""WITH b AS ({BASE_DIMENSION_SQL})
SELECT BaseLicenseNumber, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM b b2
       WHERE b2.BaseLicenseNumber = b.BaseLicenseNumber)) AS versions
FROM b GROUP BY BaseLicenseNumber HAVING count(*) > 1"""

ZONE_DIMENSION_CONFLICTS_SQL = """
SELECT CAST(LocationID AS INTEGER) AS LocationID, count(*) AS rows,
       list_sort(list_distinct(list(Zone) FILTER (WHERE Zone IS NOT NULL))) AS zone_names,
       count(DISTINCT Borough) AS boroughs
FROM zones GROUP BY LocationID HAVING count(*) > 1"""


def _audit(table: str, prefix: str, pick: str, drop: str, metered: bool) -> str:
    month_start, next_start = "TIMESTAMP '2024-02-01 00:00:00'", "TIMESTAMP '2024-03-01 00:00:00'"
    raw = f"SELECT * EXCLUDE (source_file) FROM {table} WHERE starts_with(source_file, '{prefix}{MONTH}')"
    located = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL" if metered else "PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL"
    if metered:
        return f"""WITH raw AS ({raw}),
        s1 AS (SELECT * FROM raw WHERE passenger_count > 0 AND trip_distance > 0),
        s2 AS (SELECT * FROM s1 WHERE {located}),
        s3 AS (SELECT DISTINCT * REPLACE (coalesce(payment_type, 5) AS payment_type, coalesce(RatecodeID, 1) AS RatecodeID) FROM s2),
        s4 AS (SELECT * FROM s3 WHERE {pick} >= {month_start} AND {drop} < {next_start})
        SELECT 1 AS step_no, 'positive' AS step, (SELECT count(*) FROM raw) AS rows_before, (SELECT count(*) FROM s1) AS rows_after
        UNION ALL SELECT 2, 'located', (SELECT count(*) FROM s1), (SELECT count(*) FROM s2)
        UNION ALL SELECT 3, 'deduplicated', (SELECT count(*) FROM s2), (SELECT count(*) FROM s3)
        UNION ALL SELECT 4, 'in_window', (SELECT count(*) FROM s3), (SELECT count(*) FROM s4)"""
    return f"""WITH raw AS ({raw}),
    s1 AS (SELECT * FROM raw WHERE {located}),
    s2 AS (SELECT DISTINCT * FROM s1),
    s3 AS (SELECT * FROM s2 WHERE {pick} >= {month_start} AND {drop} < {next_start})
    SELECT 1 AS step_no, 'located' AS step, (SELECT count(*) FROM raw) AS rows_before, (SELECT count(*) FROM s1) AS rows_after
    UNION ALL SELECT 2, 'deduplicated', (SELECT count(*) FROM s1), (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'in_window', (SELECT count(*) FROM s2), (SELECT count(*) FROM s3)"""


YELLOW_CLEANING_AUDIT_SQL = _audit("yellow_trips", "yellow_tripdata_", "tpep_pickup_datetime", "tpep_dropoff_datetime", True)
GREEN_CLEANING_AUDIT_SQL = _audit("green_trips", "green_tripdata_", "lpep_pickup_datetime", "lpep_dropoff_datetime", True)
FHV_CLEANING_AUDIT_SQL = _audit("fhv_trips", "fhv_tripdata_", "Pickup_DateTime", "DropOff_datetime", False)


def _repeats(table: str, label: str) -> str:
    return f"""
    SELECT '{label}' AS feed, source_file, sum(n) AS raw_rows, count(*) AS distinct_rows,
           sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE files > 1) AS cross_file_repeats
    FROM (SELECT source_file, n, count(*) OVER (PARTITION BY m, r) AS files
          FROM (SELECT source_file, regexp_extract(source_file, '\\d{{4}}-\\d{{2}}', 0) AS m,
                       row(*COLUMNS(* EXCLUDE (source_file))) AS r, count(*) AS n
                FROM {table} GROUP BY ALL))
    GROUP BY source_file"""


DUPLICATE_TRIP_REPORT_SQL = " UNION ALL ".join(
    _repeats(t, label) for t, label in (("yellow_trips", "Yellow"), ("green_trips", "Green"), ("fhv_trips", "FHV"))
)


def _late(table: str, label: str, pick: str, drop: str) -> str:
    start = "make_timestamp(CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS BIGINT), CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS BIGINT), 1, 0, 0, 0)"
    return f"""
    SELECT '{label}' AS feed, source_file, count(*) AS rows,
           count(*) FILTER (WHERE {pick} < s) AS pickup_before,
           count(*) FILTER (WHERE {pick} >= s + INTERVAL 1 MONTH) AS pickup_after,
           count(*) FILTER (WHERE {drop} >= s + INTERVAL 1 MONTH) AS dropoff_after,
           count(*) FILTER (WHERE {pick} < s - INTERVAL 365 DAY OR {pick} > s + INTERVAL 365 DAY) AS far_off
    FROM (SELECT *, {start} AS s FROM {table}) GROUP BY source_file"""


LATE_ROWS_BY_FILE_SQL = " UNION ALL ".join(
    [
        _late("yellow_trips", "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        _late("green_trips", "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
        _late("fhv_trips", "FHV", "Pickup_DateTime", "DropOff_datetime"),
    ]
)

YELLOW_MEASURE_SUMMARY_SQL = f"""
WITH raw AS (SELECT CAST(passenger_count AS DOUBLE) AS p, trip_distance AS d FROM yellow_trips
             WHERE starts_with(source_file, 'yellow_tripdata_{MONTH}'))
SELECT 'count' AS summary, CAST(count(p) AS DOUBLE) AS passenger_count, CAST(count(d) AS DOUBLE) AS trip_distance FROM raw
UNION ALL SELECT 'mean', CAST(sum(CAST(p AS DECIMAL(38, 10))) AS DOUBLE) / count(p),
                 CAST(sum(CAST(d AS DECIMAL(38, 10))) AS DOUBLE) / count(d) FROM raw
UNION ALL SELECT 'stddev', stddev_samp(p), stddev_samp(d) FROM raw
UNION ALL SELECT 'min', min(p), min(d) FROM raw
UNION ALL SELECT 'max', max(p), max(d) FROM raw"""


def _column_summary(column: str, numeric: bool) -> str:
    mean = f"CAST(sum(CAST({column} AS DECIMAL(38, 10))) AS DOUBLE) / count({column})" if numeric else "CAST(NULL AS DOUBLE)"
    std = f"stddev_samp({column})" if numeric else "CAST(NULL AS DOUBLE)"
    return (
        f"SELECT '{column}' AS column_name, count({column}) AS count, {mean} AS mean, {std} AS stddev, "
        f"CAST(min({column}) AS VARCHAR) AS min, CAST(max({column}) AS VARCHAR) AS max FROM raw"
    )


FHV_COLUMN_SUMMARY_SQL = (
    f"WITH raw AS (SELECT * FROM fhv_trips WHERE starts_with(source_file, 'fhv_tripdata_{MONTH}')) "
    + " UNION ALL ".join(
        _column_summary(c, c in ("PUlocationID", "DOlocationID", "SR_Flag"))
        for c in ("PUlocationID", "DOlocationID", "SR_Flag", "Dispatching_base_number", "Dispatching_base_num")
    )
)

FILE_INVENTORY_SQL = """
SELECT file_name, count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM (SELECT file_name, line FROM fhv_lines UNION ALL SELECT file_name, line FROM lookup_lines) GROUP BY file_name"""

RAW_LINE_PROFILE_SQL = """
WITH l AS (SELECT file_name, line_no, line FROM fhv_lines UNION ALL SELECT file_name, line_no, line FROM lookup_lines),
n AS (SELECT *, regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS norm FROM l),
h AS (SELECT file_name, norm AS header FROM n WHERE line_no = 1)
SELECT n.file_name, count(*) FILTER (WHERE n.norm = h.header) AS header_lines,
       count(*) FILTER (WHERE regexp_matches(n.line, '^\\s*$')) AS blank_lines,
       count(*) FILTER (WHERE ends_with(n.line, chr(13))) AS cr_lines,
       count(*) FILTER (WHERE starts_with(n.line, chr(65279))) AS bom_lines,
       CAST(max(length(n.line)) AS INTEGER) AS longest_line
FROM n LEFT JOIN h ON n.file_name = h.file_name GROUP BY n.file_name"""

MULTI_MONTH_BACKFILL_SQL = f"""WITH {_ALL}
SELECT 'FactYellowTaxiTripData' AS table_name, ProcessMonth, TripYear, TripMonth, count(*) AS rows FROM yellow GROUP BY ALL
UNION ALL SELECT 'FactGreenTaxiTripData', ProcessMonth, TripYear, TripMonth, count(*) FROM green GROUP BY ALL
UNION ALL SELECT 'FactFhvTaxiTripData', ProcessMonth, TripYear, TripMonth, count(*) FROM fhv GROUP BY ALL"""

REGISTER_EXISTING_FACT_FILES_SQL = f"WITH {_ALL} SELECT ProcessMonth, count(*) AS rows FROM fhv GROUP BY ProcessMonth"

EXTERNAL_APPEND_NEW_SESSION_SQL = f"""WITH {facts_cte(['2024-01', '2024-02'])}
SELECT ProcessMonth, count(*) AS rows FROM yellow GROUP BY ProcessMonth"""

def _non_blank(file_name: str) -> str:
    return f"SELECT line FROM lookup_lines WHERE file_name = '{file_name}' AND NOT regexp_matches(line, '^\\s*$')"


def _json_object(line: str = "line") -> str:
    return f"(json_valid({line}) AND json_type(CASE WHEN json_valid({line}) THEN {line} END) = 'OBJECT')"


def _json_int_or_absent(key: str, line: str = "line") -> str:
    guarded = f"CASE WHEN json_valid({line}) THEN {line} END"
    return f"coalesce(json_type({guarded}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'NULL'), TRUE)"


def _json_lines_sql(file_name: str, id_key: str, text_key: str, keep_corrupt: bool) -> str:
    ok = f"({_json_object()} AND {_json_int_or_absent(id_key)})"
    guarded = "CASE WHEN json_valid(line) THEN line END"
    corrupt = f", CASE WHEN {ok} THEN NULL ELSE line END AS _corrupt_record" if keep_corrupt else ""
    return f"""
    SELECT CASE WHEN {ok} THEN CAST(json_extract_string({guarded}, '$.{id_key}') AS BIGINT) END AS {id_key},
           CASE WHEN {_json_object()} THEN json_extract_string({guarded}, '$.{text_key}') END AS {text_key}{corrupt}
    FROM ({_non_blank(file_name)})"""


RATE_CODE_JSON_PERMISSIVE_SQL = _json_lines_sql("rate_codes.json", "RateCodeID", "RateCode", keep_corrupt=True)
RATE_CODE_DIMENSION_SQL = f"""
SELECT RateCodeID, RateCode FROM ({RATE_CODE_JSON_PERMISSIVE_SQL}) WHERE _corrupt_record IS NULL"""
PAYMENT_TYPE_DIMENSION_SQL = _json_lines_sql("payment_types.json", "PaymentTypeID", "PaymentType", keep_corrupt=False)

RATE_CODE_USAGE_SQL = f"""
WITH codes AS ({RATE_CODE_DIMENSION_SQL}),
raw AS (SELECT 'Yellow' AS feed, CAST(RatecodeID AS INTEGER) AS RatecodeID FROM yellow_trips
        WHERE starts_with(source_file, 'yellow_tripdata_{MONTH}')
        UNION ALL
        SELECT 'Green', CAST(RatecodeID AS INTEGER) FROM green_trips WHERE starts_with(source_file, 'green_tripdata_{MONTH}'))
SELECT feed, RatecodeID, count(*) AS trips,
       coalesce(RatecodeID IN (SELECT RateCodeID FROM codes WHERE RateCodeID IS NOT NULL), FALSE) AS in_dimension
FROM raw GROUP BY feed, RatecodeID"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""WITH {_ONE},
payments AS ({PAYMENT_TYPE_DIMENSION_SQL})
SELECT TaxiType, PaymentType, count(*) AS trips, CAST(sum(CAST(TotalAmount AS DECIMAL(38, 10))) AS DOUBLE) AS total_amount,
       coalesce(PaymentType IN (SELECT PaymentTypeID FROM payments WHERE PaymentTypeID IS NOT NULL), FALSE) AS known
FROM (SELECT 'Yellow' AS TaxiType, PaymentType, TotalAmount FROM yellow
      UNION ALL SELECT 'Green', PaymentType, TotalAmount FROM green)
GROUP BY TaxiType, PaymentType"""


def _stored_rows(months, with_month: bool) -> str:
    month_col = ", CAST(NULL AS INTEGER) AS process_month" if with_month else ""
    fact_month = ", ProcessMonth AS process_month" if with_month else ""
    group = ", process_month" if with_month else ""
    return f"""WITH {facts_cte(months)}
    SELECT table_name{group}, count(*) AS rows FROM (
        SELECT 'DimTaxiZones' AS table_name{month_col} FROM zones
        UNION ALL SELECT 'DimRateCodes'{month_col} FROM ({RATE_CODE_DIMENSION_SQL})
        UNION ALL SELECT 'DimPaymentTypes'{month_col} FROM ({PAYMENT_TYPE_DIMENSION_SQL})
        UNION ALL SELECT 'DimFHVBases'{month_col} FROM dispatch_bases
        UNION ALL SELECT 'FactYellowTaxiTripData'{fact_month} FROM yellow
        UNION ALL SELECT 'FactGreenTaxiTripData'{fact_month} FROM green
        UNION ALL SELECT 'FactFhvTaxiTripData'{fact_month} FROM fhv)
    GROUP BY table_name{group}"""


MONTHLY_WAREHOUSE_LOAD_SQL = _stored_rows([MONTH], with_month=False)
MONTH_RELOAD_RESTART_SQL = _stored_rows(["2024-01", "2024-02"], with_month=True)

# Versions: January; January and February; the same with only the February trips inside the month.
WAREHOUSE_VERSIONS_SQL = f"""WITH {facts_cte(['2024-01', '2024-02'])},
inside AS (SELECT *, ProcessMonth = 202401 OR coalesce(PickupTime >= TIMESTAMP '2024-02-01' AND DropTime < TIMESTAMP '2024-03-01', false) AS ok FROM facts),
versions AS (SELECT * FROM (VALUES (1), (2), (3)) AS v(version)),
seen AS (SELECT version, TaxiType, ProcessMonth FROM inside, versions
         WHERE (version > 1 OR ProcessMonth = 202401) AND (version < 3 OR ok)),
dims AS (SELECT 'DimTaxiZones' AS table_name, count(*) AS n FROM zones UNION ALL SELECT 'DimFHVBases', count(*) FROM dispatch_bases
         UNION ALL SELECT 'DimRateCodes', count(*) FROM ({RATE_CODE_DIMENSION_SQL})
         UNION ALL SELECT 'DimPaymentTypes', count(*) FROM ({PAYMENT_TYPE_DIMENSION_SQL}))
SELECT CAST(version AS INTEGER) AS version, table_name, CAST(NULL AS INTEGER) AS process_month, n AS rows FROM dims, versions
UNION ALL
SELECT CAST(version AS INTEGER), CASE TaxiType WHEN 'FHV' THEN 'FactFhvTaxiTripData' ELSE 'Fact' || TaxiType || 'TaxiTripData' END,
       ProcessMonth, count(*) FROM seen GROUP BY ALL
UNION ALL
SELECT CAST(version AS INTEGER), 'TripDetails', ProcessMonth, count(*) FROM seen GROUP BY ALL"""

PUBLISHED_FACT_VIEWS_SQL = f"""WITH {_ONE}
SELECT 'FactYellowTaxiTripData' AS view_name, CAST(14 AS INTEGER) AS columns, (SELECT count(*) FROM yellow) AS rows
UNION ALL SELECT 'FactGreenTaxiTripData', CAST(14 AS INTEGER), (SELECT count(*) FROM green)
UNION ALL SELECT 'FactFhvTaxiTripData', CAST(10 AS INTEGER), (SELECT count(*) FROM fhv)"""

DISTINCT_ROUTES_CSV_PARQUET_SQL = f"""WITH {_ONE},
n AS (SELECT count(*) AS routes FROM (SELECT DISTINCT PickupLocationId, DropLocationId FROM green))
SELECT routes AS routes_from_csv, routes AS routes_from_parquet FROM n"""


def _tenths(column: str) -> str:
    return f"make_timestamp(epoch_us({column}) // 100000 * 100000) AS {column}"


GREEN_FACT_CSV_EXPORT_SQL = f"""WITH {_ONE}
SELECT * EXCLUDE (ProcessMonth) REPLACE ({_tenths('PickupTime')}, {_tenths('DropTime')}) FROM green"""


def _cleaning_summary(table: str, label: str, prefix: str, pick: str, drop: str, metered: bool, months=MONTHS) -> str:
    base = f"""SELECT * EXCLUDE (source_file), {_process_month()} AS ProcessMonth FROM {table}
               WHERE {_month_filter(prefix, months)}"""
    positive = "passenger_count > 0 AND trip_distance > 0" if metered else "TRUE"
    located = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL" if metered else "PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL"
    fill = " REPLACE (coalesce(payment_type, 5) AS payment_type, coalesce(RatecodeID, 1) AS RatecodeID)" if metered else ""
    month_start = "make_timestamp(CAST(ProcessMonth // 100 AS BIGINT), CAST(ProcessMonth % 100 AS BIGINT), 1, 0, 0, 0)"
    return f"""
    SELECT '{label}' AS feed, r.ProcessMonth, r.raw_rows, r.positive_rows, r.located_rows,
           coalesce(d.fact_rows, 0) AS fact_rows, coalesce(d.in_window_rows, 0) AS in_window_rows
    FROM (SELECT ProcessMonth, count(*) AS raw_rows, count(*) FILTER (WHERE {positive}) AS positive_rows,
                 count(*) FILTER (WHERE {positive} AND {located}) AS located_rows
          FROM ({base}) GROUP BY ProcessMonth) r
    LEFT JOIN (SELECT ProcessMonth, count(*) AS fact_rows,
                      count(*) FILTER (WHERE {pick} >= {month_start} AND {drop} < {month_start} + INTERVAL 1 MONTH) AS in_window_rows
               FROM (SELECT DISTINCT *{fill} FROM ({base}) WHERE {positive} AND {located}) GROUP BY ProcessMonth) d
    ON r.ProcessMonth = d.ProcessMonth"""


CLEANING_SUMMARY_BY_MONTH_SQL = " UNION ALL ".join(
    [
        _cleaning_summary("yellow_trips", "Yellow", "yellow_tripdata_", "tpep_pickup_datetime", "tpep_dropoff_datetime", True),
        _cleaning_summary("green_trips", "Green", "green_tripdata_", "lpep_pickup_datetime", "lpep_dropoff_datetime", True),
        _cleaning_summary("fhv_trips", "FHV", "fhv_tripdata_", "Pickup_DateTime", "DropOff_datetime", False),
    ]
)


MONTHLY_LOAD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, ProcessMonth, raw_rows, positive_rows, located_rows, fact_rows, in_window_rows "
    f"FROM ({_cleaning_summary(*spec, months=[MONTH])})"
    for table, spec in (
        ("FactYellowTaxiTripData", ("yellow_trips", "Yellow", "yellow_tripdata_", "tpep_pickup_datetime", "tpep_dropoff_datetime", True)),
        ("FactGreenTaxiTripData", ("green_trips", "Green", "green_tripdata_", "lpep_pickup_datetime", "lpep_dropoff_datetime", True)),
        ("FactFhvTaxiTripData", ("fhv_trips", "FHV", "fhv_tripdata_", "Pickup_DateTime", "DropOff_datetime", False)),
    )
)


def _layout_rows() -> str:
    from meterline.schemas import WAREHOUSE_LAYOUT

    rows = [
        f"('{table}', {i + 1}, '{name}', '{dtype}')"
        for table, columns in WAREHOUSE_LAYOUT.items()
        for i, (name, dtype) in enumerate(columns)
    ]
    return ", ".join(rows)


WAREHOUSE_SCHEMA_REPORT_SQL = f"""
SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type
FROM (VALUES {_layout_rows()}) AS t(table_name, ordinal, column_name, data_type)"""

YELLOW_FACT_ALL_MONTHS_SQL = _metered_fact("yellow_trips", "yellow_tripdata_", "tpep", MONTHS)

SHARED_TRIPS_BY_BOROUGH_ALL_MONTHS_SQL = f"""WITH {_ALL},
shared AS (SELECT 'Green' AS TaxiType, PickupLocationId FROM green WHERE TripType = 'SharedTrip'
           UNION ALL SELECT 'Yellow', PickupLocationId FROM yellow WHERE TripType = 'SharedTrip'
           UNION ALL SELECT BaseType, PickupLocationId FROM enriched WHERE TripType = 'SharedTrip')
SELECT z.Borough, s.TaxiType, count(*) AS TotalSharedTrips
FROM zones z LEFT JOIN shared s ON s.PickupLocationId = z.LocationID
GROUP BY z.Borough, s.TaxiType ORDER BY z.Borough NULLS FIRST, s.TaxiType NULLS FIRST"""

# Counts trips at the start of every hour and at every pickup in it, one by one.
TRIPS_UNDER_WAY_SQL = f"""WITH {_ALL},
trips AS (SELECT TaxiType, PickupTime AS a, DropTime AS b FROM facts WHERE DropTime > PickupTime),
hours AS (SELECT TaxiType, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS h
          FROM (SELECT DISTINCT TaxiType FROM facts)),
instants AS (SELECT TaxiType, h, h AS t FROM hours
             UNION SELECT TaxiType, date_trunc('hour', a), a FROM trips WHERE a >= TIMESTAMP '2024-01-01' AND a < TIMESTAMP '2024-04-01'),
running AS (SELECT i.TaxiType, i.h, i.t, count(trips.a) AS n FROM instants i
            LEFT JOIN trips ON trips.TaxiType = i.TaxiType AND a <= t AND t < b GROUP BY ALL),
spent AS (SELECT hours.TaxiType, h, sum(date_diff('microsecond', greatest(a, h), least(b, h + INTERVAL 1 HOUR))) / 3600000000.0 AS mean
          FROM hours JOIN trips ON trips.TaxiType = hours.TaxiType AND a < h + INTERVAL 1 HOUR AND b > h GROUP BY ALL)
SELECT r.TaxiType, r.h AS hour_start, max(n) AS peak_trips, CAST(coalesce(any_value(mean), 0) AS DOUBLE) AS mean_trips
FROM running r LEFT JOIN spent ON spent.TaxiType = r.TaxiType AND spent.h = r.h GROUP BY ALL"""

SHAREABLE_SOLO_TRIPS_SQL = f"""WITH solo AS (
    SELECT DISTINCT 'Yellow' AS TaxiType, PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes, TripType
    FROM ({_metered_fact('timed_yellow_trips', 'yellow_tripdata_', 'tpep', MONTHS)}) WHERE TripType = 'SoloTrip'
    UNION ALL
    SELECT DISTINCT 'Green', PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes, TripType
    FROM ({_metered_fact('timed_green_trips', 'green_tripdata_', 'lpep', MONTHS)}) WHERE TripType = 'SoloTrip'),
gaps AS (SELECT *, PickupTime - lag(PickupTime) OVER route <= INTERVAL 5 MINUTES AS close FROM solo
         WINDOW route AS (PARTITION BY PickupLocationId, DropLocationId ORDER BY PickupTime)),
chains AS (SELECT *, sum(CASE WHEN close THEN 0 ELSE 1 END) OVER (PARTITION BY PickupLocationId, DropLocationId
                  ORDER BY PickupTime ROWS UNBOUNDED PRECEDING) AS chain FROM gaps),
sizes AS (SELECT PickupLocationId, DropLocationId, chain, count(*) AS n FROM chains GROUP BY ALL)
SELECT PickupLocationId, DropLocationId, CAST(sum(n) AS BIGINT) AS solo_trips, CAST(sum(n // 2) AS BIGINT) AS shareable_pairs
FROM sizes GROUP BY ALL"""

APPROX_TOP_ROUTES_SQL = f"""WITH {_ONE},
pairs AS (SELECT PickupLocationId, DropLocationId, count(*) AS trips FROM yellow GROUP BY ALL)
SELECT PickupLocationId, DropLocationId, trips FROM pairs
WHERE trips >= 0.005 * (SELECT count(*) FROM yellow)
ORDER BY trips DESC, PickupLocationId, DropLocationId LIMIT 20"""

TABLE_LIFECYCLE_SQL = f"""WITH {_ONE}, n AS (SELECT count(*) AS rows FROM green)
SELECT 'MANAGED' AS table_kind, 'parquet' AS provider, rows, FALSE AS files_left, CAST(NULL AS BIGINT) AS rows_after_reregister FROM n
UNION ALL SELECT 'EXTERNAL', 'parquet', rows, TRUE, rows FROM n"""

def _csv_fields(text: str) -> str:
    """Comma-separated fields of a line, a double-quoted field unquoted; a list, 1-based."""
    raw = f"regexp_extract_all({text} || ',', '(\"[^\"]*\"|[^,\"]*),', 1)"
    return f"list_transform({raw}, lambda f: regexp_replace(f, '^\"(.*)\"$', '\\1'))"


def _strict_ts(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END"


def _strict_int(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '[+-]?\\d+') THEN TRY_CAST({f} AS INTEGER) END"


_FHV_FIELD_NAMES = ["Pickup_DateTime", "DropOff_datetime", "PUlocationID", "DOlocationID", "SR_Flag", "Dispatching_base_number", "Dispatching_base_num"]


def _fhv_parsed_lines() -> str:
    fields = [f"nullif(fields[{i + 1}], '')" for i in range(7)]
    typed = [_strict_ts(fields[0]), _strict_ts(fields[1]), _strict_int(fields[2]), _strict_int(fields[3]), _strict_int(fields[4]), fields[5], fields[6]]
    ok = " AND ".join(f"({fields[i]} IS NULL OR {typed[i]} IS NOT NULL)" for i in range(5))
    return f"""
    SELECT {", ".join(f"{expr} AS {name}" for expr, name in zip(typed, _FHV_FIELD_NAMES))}, file_name, line_no, text,
           len(string_split(regexp_replace(text, '"[^"]*"', '', 'g'), ',')) = 7 AND {ok} AS well_formed
    FROM (SELECT file_name, line_no, text, {_csv_fields('text')} AS fields
          FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM fhv_lines))"""


FHV_LINES_PARSE_SQL = f"""
SELECT {", ".join(_FHV_FIELD_NAMES)}, file_name, line_no FROM ({_fhv_parsed_lines()})
WHERE line_no <> 1 AND text <> ''"""

FHV_CSV_QUARANTINE_SQL = f"""
SELECT {", ".join(_FHV_FIELD_NAMES)}, file_name, line_no FROM ({_fhv_parsed_lines()})
WHERE text <> '' AND regexp_replace(text, '^' || chr(65279), '') <> '{FHV_HEADER_TEXT}' AND well_formed"""

RATE_CODE_CSV_PERMISSIVE_SQL = f"""
SELECT nullif(fields[1], '') AS RateCodeID, nullif(fields[2], '') AS RateCode
FROM (SELECT line_no, {_csv_fields('text')} AS fields
      FROM (SELECT line_no, regexp_replace(line, '\\r$', '') AS text FROM lookup_lines WHERE file_name = 'rate_codes.csv')
      WHERE line_no <> 1 AND text <> '')"""

# Query name -> reference SQL, for the jobs whose default result SQL can state exactly.
REFERENCE_SQL = {
    "yellow_fact_load": YELLOW_FACT_SQL,
    "green_fact_load": GREEN_FACT_SQL,
    "fhv_fact_load": FHV_FACT_SQL,
    "zone_dimension_load": ZONE_DIMENSION_SQL,
    "base_dimension_load": BASE_DIMENSION_SQL,
    "fhv_enriched_trips": FHV_ENRICHED_TRIPS_SQL,
    "trip_time_by_base": TRIP_TIME_BY_BASE_SQL,
    "merged_metered_trips": MERGED_METERED_TRIPS_SQL,
    "merged_trip_overlap": MERGED_TRIP_OVERLAP_SQL,
    "shared_trips_by_borough": SHARED_TRIPS_BY_BOROUGH_SQL,
    "trip_duration_profile": TRIP_DURATION_PROFILE_SQL,
    "trip_counts_by_day": TRIP_COUNTS_BY_DAY_SQL,
    "trip_time_by_pickup_zone": TRIP_TIME_BY_PICKUP_ZONE_SQL,
    "hourly_pickups_by_zone": HOURLY_PICKUPS_BY_ZONE_SQL,
    "shared_trip_share_by_month": SHARED_TRIP_SHARE_BY_MONTH_SQL,
    "vendor_monthly_summary": VENDOR_MONTHLY_SUMMARY_SQL,
    "unknown_zone_trips": UNKNOWN_ZONE_TRIPS_SQL,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX_SQL,
    "top_pickup_zones_per_borough": TOP_PICKUP_ZONES_PER_BOROUGH_SQL,
    "base_monthly_activity": BASE_MONTHLY_ACTIVITY_SQL,
    "bases_without_trips": BASES_WITHOUT_TRIPS_SQL,
    "unmatched_fhv_bases": UNMATCHED_FHV_BASES_SQL,
    "duplicate_base_licences": DUPLICATE_BASE_LICENCES_SQL,
    "zone_dimension_conflicts": ZONE_DIMENSION_CONFLICTS_SQL,
    "yellow_cleaning_audit": YELLOW_CLEANING_AUDIT_SQL,
    "green_cleaning_audit": GREEN_CLEANING_AUDIT_SQL,
    "fhv_cleaning_audit": FHV_CLEANING_AUDIT_SQL,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT_SQL,
    "late_rows_by_file": LATE_ROWS_BY_FILE_SQL,
    "yellow_measure_summary": YELLOW_MEASURE_SUMMARY_SQL,
    "fhv_column_summary": FHV_COLUMN_SUMMARY_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "raw_line_profile": RAW_LINE_PROFILE_SQL,
    "multi_month_backfill": MULTI_MONTH_BACKFILL_SQL,
    "register_existing_fact_files": REGISTER_EXISTING_FACT_FILES_SQL,
    "external_append_new_session": EXTERNAL_APPEND_NEW_SESSION_SQL,
    "rate_code_json_permissive": RATE_CODE_JSON_PERMISSIVE_SQL,
    "rate_code_dimension_load": RATE_CODE_DIMENSION_SQL,
    "lookup_json_quarantine": RATE_CODE_DIMENSION_SQL,
    "payment_type_dimension_load": PAYMENT_TYPE_DIMENSION_SQL,
    "rate_code_usage": RATE_CODE_USAGE_SQL,
    "revenue_by_payment_type": REVENUE_BY_PAYMENT_TYPE_SQL,
    "monthly_warehouse_load": MONTHLY_WAREHOUSE_LOAD_SQL,
    "month_reload_restart": MONTH_RELOAD_RESTART_SQL,
    "warehouse_versions": WAREHOUSE_VERSIONS_SQL,
    "published_fact_views": PUBLISHED_FACT_VIEWS_SQL,
    "distinct_routes_csv_parquet": DISTINCT_ROUTES_CSV_PARQUET_SQL,
    "green_fact_csv_export": GREEN_FACT_CSV_EXPORT_SQL,
    "cleaning_summary_by_month": CLEANING_SUMMARY_BY_MONTH_SQL,
    "monthly_load_audit": MONTHLY_LOAD_AUDIT_SQL,
    "warehouse_schema_report": WAREHOUSE_SCHEMA_REPORT_SQL,
    "trips_under_way": TRIPS_UNDER_WAY_SQL,
    "shareable_solo_trips": SHAREABLE_SOLO_TRIPS_SQL,
    "approx_top_routes": APPROX_TOP_ROUTES_SQL,
    "table_lifecycle": TABLE_LIFECYCLE_SQL,
    "fhv_lines_parse": FHV_LINES_PARSE_SQL,
    "fhv_csv_quarantine": FHV_CSV_QUARANTINE_SQL,
    "rate_code_csv_permissive": RATE_CODE_CSV_PERMISSIVE_SQL,
}
