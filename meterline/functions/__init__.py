"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from meterline.functions.text import (
    is_blank,
    parse_int_strict,
    parse_timestamp_strict,
    strip_bom,
    strip_trailing_cr,
)
from meterline.functions.trips import (
    SHARED_TRIP,
    SOLO_TRIP,
    date_parts,
    duration_minutes,
    trip_type,
)

__all__ = [
    "SHARED_TRIP",
    "SOLO_TRIP",
    "date_parts",
    "duration_minutes",
    "is_blank",
    "parse_int_strict",
    "parse_timestamp_strict",
    "strip_bom",
    "strip_trailing_cr",
    "trip_type",
]
