"""Strict parsing of landed text fields, all as JVM-side expressions.

Spark's own timestamp parsers read in the session time zone, which moves
wall-clock times that fall into a clock-change gap. Landed trip times are
zone-free, so timestamps are validated by pattern and cast to
``timestamp_ntz``, which also rejects impossible dates such as February 30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INT_PATTERN = r"^[+-]?\d+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def strip_bom(c) -> Column:
    """Drop a byte-order mark at the start of a line."""
    return F.regexp_replace(_col(c), "^" + BOM, "")


def is_blank(c) -> Column:
    """Empty or made only of white space."""
    return _col(c).rlike(r"^\s*$")


def parse_timestamp_strict(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-free timestamp; null if it is not one.

    Null input stays null. Calendar-invalid values (Feb 30, hour 24, second 60)
    give null rather than rolling over.
    """
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_int_strict(c) -> Column:
    """An optionally signed decimal integer in int range; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))
