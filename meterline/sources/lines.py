"""Landed text files as lines: parse for-hire CSV lines, profile and size files.

The unit here is a DataFrame of ``(file_name, line_no, line)``. In production it
comes from ``read_landed_lines`` over a landing folder; it can equally be a
table of landed lines. Parsing is per line with built-in expressions
(``from_csv``, pattern checks, ``timestamp_ntz`` casts), so every line is
handled independently and in parallel, and a bad field never hides the
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.text import (
    BOM,
    is_blank,
    parse_int_strict,
    parse_timestamp_strict,
    strip_bom,
    strip_trailing_cr,
)
from meterline.operators.joins import broadcast_if_small
from meterline.schemas import FHV_HEADER, FHV_LANDING_SCHEMA
from meterline.sources.records import CORRUPT, CSV_OPTIONS, UNCLOSED_QUOTE
from meterline.workspace import stored

_FIELDS = [f.name for f in FHV_LANDING_SCHEMA.fields]
_TIMESTAMPS = _FIELDS[:2]
_INTS = _FIELDS[2:5]
_TEXTS = _FIELDS[5:]
_AS_STRINGS = ", ".join(f"`{name}` string" for name in _FIELDS)
LINE_KEY = ["file_name", "line_no"]


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` as ``(file_name, line_no, line)``.

    Files are read as splittable text: a large file is spread over many tasks
    and no file is ever held whole. Only ``\n`` ends a line, so a carriage
    return stays visible at the end of its line. See ``number_lines``.
    """
    scanned = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    return number_lines(scanned)


def number_lines(scanned: DataFrame) -> DataFrame:
    """Line numbers from a text scan carrying ``_path``, ``file_name``, ``_split`` (split start) and ``_id``.

    Files are told apart by their full path: files of the same name in
    different folders are each numbered from 1.

    Within one scan task ``monotonically_increasing_id`` counts rows in file
    order, so a line's position in its split is ``_id`` minus the split's
    smallest id. Lines per split are counted in a small aggregate; a running
    sum over each file's splits (one row per split, never per line) gives each
    split's first line number, which is broadcast back to the lines.
    """
    splits = scanned.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    in_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = splits.select("_path", "_split", "_first", (F.sum("_n").over(in_file) - F.col("_n")).alias("_before"))
    numbered = scanned.join(broadcast_if_small(offsets), ["_path", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _typed_fields(strings: DataFrame, strict: bool):
    """Typed columns plus, when ``strict``, a flag that every non-null field parsed."""
    typed = {}
    ok = F.lit(True)
    for name in _TIMESTAMPS:
        typed[name] = parse_timestamp_strict(F.col(f"_r.{name}"))
    for name in _INTS:
        typed[name] = parse_int_strict(F.col(f"_r.{name}"))
    for name in _TEXTS:
        typed[name] = F.col(f"_r.{name}")
    if strict:
        for name in _TIMESTAMPS + _INTS:
            ok = ok & (F.col(f"_r.{name}").isNull() | typed[name].isNotNull())
    return typed, ok


def parse_fhv_lines(lines: DataFrame) -> DataFrame:
    """All for-hire lines as the declared seven fields, tolerating bad fields.

    Line 1 of each file (its header) and empty lines give no row; a trailing
    carriage return is not part of any field. Missing fields are null, fields
    beyond seven are dropped, and a field that does not parse as its type is
    null while the others keep their values. Repeated lines give repeated rows.
    """
    text = strip_trailing_cr("line")
    kept = lines.where((F.col("line_no") != 1) & (text != ""))
    parsed = kept.select(*LINE_KEY, F.from_csv(text, _AS_STRINGS, CSV_OPTIONS).alias("_r"))
    typed, _ = _typed_fields(parsed, strict=False)
    return parsed.select(*[typed[name].alias(name) for name in _FIELDS], *LINE_KEY)


def classify_fhv_lines(lines: DataFrame) -> DataFrame:
    """Strict parse of every for-hire line with its outcome.

    Columns: the seven typed fields, ``file_name``, ``line_no``, ``line``,
    ``outcome`` ('accepted', 'rejected', 'header', 'empty') and ``reason``
    (for rejected lines). A header is a line equal to the feed header once a
    leading byte-order mark and a trailing carriage return are removed. An
    accepted line has exactly seven fields, each empty or parsing as its type.
    """
    text = strip_trailing_cr("line")
    record = F.from_csv(text, f"{_AS_STRINGS}, `{CORRUPT}` string", {**CSV_OPTIONS, "columnNameOfCorruptRecord": CORRUPT})
    # Exploded, so that a filter on the outcome stays behind the parser; moved before it, it would parse each line many times.
    parsed = lines.select(*LINE_KEY, "line", text.alias("_text"), F.explode(F.array(record)).alias("_r"))
    typed, ok = _typed_fields(parsed, strict=True)
    whole = F.col(f"_r.{CORRUPT}").isNull() & ~F.col("_text").rlike(UNCLOSED_QUOTE)
    is_header = strip_bom(F.col("_text")) == FHV_HEADER
    outcome = (
        F.when(F.col("_text") == "", "empty")
        .when(is_header, "header")
        .when(whole & ok, "accepted")
        .otherwise("rejected")
    )
    reason = (
        F.when(~whole, F.lit("not exactly seven fields, or a quoted field that does not end"))
        .otherwise(F.lit("a field does not parse as its declared type"))
    )
    return parsed.select(
        *[typed[name].alias(name) for name in _FIELDS],
        *LINE_KEY,
        "line",
        outcome.alias("outcome"),
        F.when(outcome == "rejected", reason).alias("reason"),
    )


def column_types_by_file(lines: DataFrame) -> DataFrame:
    """The type that each column of each for-hire file really has, and the values that break the declared one.

    Header and empty lines do not count. ``missing`` counts lines too short to
    hold the column, ``filled`` non-empty fields and ``misfits`` those that do
    not parse as declared.
    """
    text = strip_trailing_cr("line")
    data = (text != "") & (strip_bom(text) != FHV_HEADER)
    bare = F.regexp_replace(text, r'''(^|,)"(?:[^"]|"")*+"(?=,|\z)''', "$1")
    parsed = lines.select(
        "file_name", data.alias("_data"), F.size(F.split(bare, ",")).alias("_size"), F.from_csv(text, _AS_STRINGS, CSV_OPTIONS).alias("_r")
    )
    counts, columns = [], []
    for place, name in enumerate(_FIELDS):
        value = F.when(F.col("_data") & (F.col(f"_r.{name}") != ""), F.col(f"_r.{name}"))
        declared = "timestamp" if name in _TIMESTAMPS else "int" if name in _INTS else "string"
        counts += [
            F.count_if(F.col("_data") & (F.col("_size") <= place)).alias(f"missing{place}"),
            F.count(value).alias(f"filled{place}"),
            F.count(parse_int_strict(value)).alias(f"int{place}"),
            F.count(parse_timestamp_strict(value)).alias(f"timestamp{place}"),
        ]
        filled, ints, times = (F.col(f"{kind}{place}") for kind in ("filled", "int", "timestamp"))
        inferred = F.when(filled == 0, "string").when(ints == filled, "int").when(times == filled, "timestamp").otherwise("string")
        misfits = {"int": filled - ints, "timestamp": filled - times, "string": F.lit(0).cast("long")}[declared]
        columns.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(declared).alias("declared_type"),
                inferred.alias("inferred_type"),
                filled.alias("filled"),
                F.col(f"missing{place}").alias("missing"),
                misfits.alias("misfits"),
            )
        )
    return parsed.groupBy("file_name").agg(*counts).select("file_name", F.inline(F.array(*columns)))


def accepted_fhv_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "accepted").select(*_FIELDS, *LINE_KEY)


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: line count and size in bytes (UTF-8 bytes of each line plus its newline)."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )


def raw_line_profile(lines: DataFrame) -> DataFrame:
    """Per file: header repeats, blank lines, carriage returns, byte-order marks and longest line.

    The header of a file is its line 1 with a byte-order mark and a trailing
    carriage return removed; ``header_lines`` counts lines equal to it after
    the same removal, line 1 included. ``longest_line`` is in code points.
    The per-file headers (one row per file) are stored once and broadcast, so
    a file holding most of the lines is not gathered into one task by the join.
    """
    norm = strip_bom(strip_trailing_cr("line"))
    first = lines.where(F.col("line_no") == 1)
    headers = stored(first.select(F.col("file_name").alias("_file"), norm.alias("_header")), "file_headers")
    marked = lines.join(broadcast_if_small(headers), F.col("file_name") == F.col("_file"), "left")
    return marked.groupBy("file_name").agg(
        F.count(F.when(norm == F.col("_header"), 1)).alias("header_lines"),
        F.count(F.when(is_blank("line"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("cr_lines"),
        F.count(F.when(F.col("line").startswith(BOM), 1)).alias("bom_lines"),
        F.max(F.length("line")).cast("int").alias("longest_line"),
    )
