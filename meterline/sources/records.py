"""Parse landed text lines as JSON or CSV records, keeping track of malformed ones.

Inputs are DataFrames with a string column of raw lines (``line`` by default):
``spark.read.text(path)`` renamed, or a table of landed lines. Parsing uses
``from_json`` / ``from_csv``, so it runs JVM-side and in parallel like the file
readers, with one difference the file readers cannot offer: the raw line stays
next to the parsed values, which is what a quarantine needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.text import is_blank, strip_trailing_cr

CORRUPT = "_corrupt_record"
#: A doubled quote inside a quoted field stands for one quote; a backslash is plain text.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
#: A line whose last field opens a quote that never closes.
UNCLOSED_QUOTE = r'''^(?:(?:"(?:[^"]|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]|"")*+\z'''


def struct_schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct_schema(schema).fields)


def parse_json_column(line: Column, schema) -> Column:
    """``from_json`` in PERMISSIVE mode with a corrupt-record field appended.

    The mode is passed explicitly: without it a field of the wrong type (a
    quoted id where an integer is declared) is not reported as corrupt.
    """
    fields = struct_schema(schema)
    with_corrupt = T.StructType(list(fields.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(line, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _json_values(line: Column) -> Column:
    """An array of the JSON values of a line and, last, the line's own digest; null if that is not valid JSON.

    The parser stops at the bracket that closes the array. A line that holds that
    bracket itself cannot hold its own digest after it.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), F.sha2(line, 256), F.lit('"]')))


def whole_json_value(text: Column) -> Column:
    """A text's JSON value; null if it is not exactly one, with nothing after it."""
    values = _json_values(text)
    alone = F.try_variant_get(values, "$[1]", "string") == F.sha2(text, 256)
    return F.when(alone, F.try_variant_get(values, "$[0]", "variant"))


def is_json_object(line: Column) -> Column:
    """Whether a line is exactly one JSON object, with nothing after it."""
    return F.coalesce(F.schema_of_variant(whole_json_value(line)).startswith("OBJECT"), F.lit(False))


def has_text_fields(line: Column, schema) -> Column:
    """Whether every declared string field of a JSON line is a string, null or absent."""
    values = _json_values(line)
    ok = F.lit(True)
    for field in struct_schema(schema).fields:
        if isinstance(field.dataType, T.StringType):
            kind = F.schema_of_variant(F.try_variant_get(values, f"$[0]['{field.name}']", "variant"))
            ok = ok & F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))
    return ok


def json_lines_permissive(lines: DataFrame, schema, line_col: str = "line", keep=()) -> DataFrame:
    """Every non-blank line gives one row; a broken line keeps its text in ``_corrupt_record``.

    A line that is not exactly one JSON object gives no values.
    """
    fields = [f.name for f in struct_schema(schema).fields]
    line = F.col(line_col)
    parsed = lines.where(~is_blank(line_col)).select(
        *keep, line.alias("_line"), is_json_object(line).alias("_whole"), parse_json_column(line, schema).alias("_r")
    )
    return parsed.select(
        *keep,
        *[F.when(F.col("_whole"), F.col(f"_r.{name}")).alias(name) for name in fields],
        F.when(F.col("_whole"), F.col(f"_r.{CORRUPT}")).otherwise(F.col("_line")).alias(CORRUPT),
    )


def json_lines_drop_malformed(lines: DataFrame, schema, line_col: str = "line") -> DataFrame:
    """Rows of the lines that parse; malformed lines are silently dropped."""
    fields = [f.name for f in struct_schema(schema).fields]
    rows = json_lines_permissive(lines, schema, line_col)
    return rows.where(F.col(CORRUPT).isNull()).select(*fields)


def json_reject_reason(line: Column) -> Column:
    """Why a JSON line was refused: bad syntax, or values of the wrong type."""
    return F.when(is_json_object(line), F.lit("a field does not match the declared type")).otherwise(
        F.lit("not one valid JSON object")
    )


def split_json_lines(lines: DataFrame, schema, line_col: str = "line", source_col: str | None = "file_name") -> DataFrame:
    """Parse once and tag each non-blank line as accepted or rejected.

    Columns: the declared fields, ``accepted`` boolean, then ``source_path``,
    ``raw_record`` and ``reason`` (null reason for accepted lines).
    """
    fields = [f.name for f in struct_schema(schema).fields]
    source = F.col(source_col) if source_col else F.lit(None).cast("string")
    parsed = lines.where(~is_blank(line_col)).select(
        source.alias("source_path"),
        F.col(line_col).alias("raw_record"),
        parse_json_column(F.col(line_col), schema).alias("_r"),
    )
    line = F.col("raw_record")
    accepted = F.col(f"_r.{CORRUPT}").isNull() & is_json_object(line) & has_text_fields(line, schema)
    return parsed.select(
        *[F.col(f"_r.{name}").alias(name) for name in fields],
        accepted.alias("accepted"),
        "source_path",
        "raw_record",
        F.when(~accepted, json_reject_reason(F.col("raw_record"))).alias("reason"),
    )


def csv_lines_permissive(lines: DataFrame, schema, line_col: str = "line", header_line_no: int | None = 1) -> DataFrame:
    """CSV lines as the declared (string) columns, PERMISSIVE: short rows padded, long rows cut.

    The header line (``line_no`` = ``header_line_no``) and empty lines give no row;
    a trailing carriage return is not part of any field; quotes are removed.
    """
    fields = [f.name for f in struct_schema(schema).fields]
    text = strip_trailing_cr(line_col)
    kept = lines
    if header_line_no is not None:
        kept = kept.where(F.col("line_no") != header_line_no)
    kept = kept.where(text != "")
    parsed = kept.select(F.from_csv(text, _ddl(schema), CSV_OPTIONS).alias("_r"))
    return parsed.select(*[F.col(f"_r.{name}").alias(name) for name in fields])
