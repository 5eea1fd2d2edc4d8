"""Find out what JSON files really hold: every path, the type of its values, and the values that break a declared type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.text import is_blank
from meterline.sources.records import struct_schema, whole_json_value

#: Type names by the first word that Spark gives a JSON value's type.
_KINDS = {
    "OBJECT": "struct",
    "ARRAY": "array",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
}


def value_type(value: Column) -> Column:
    """``struct``, ``array``, ``bigint``, ``double``, ``boolean`` or ``string``; null for a null."""
    kinds = F.create_map(*(F.lit(part) for pair in _KINDS.items() for part in pair))
    return kinds[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]


def declared_types(schema: T.StructType | str, prefix: str = "") -> dict[str, str]:
    """The type names that a schema declares for its paths, nested fields included."""
    found = {}
    for field in struct_schema(schema).fields:
        path = f"{prefix}{field.name}"
        nested = isinstance(field.dataType, T.StructType)
        found[path] = "struct" if nested else "array" if isinstance(field.dataType, T.ArrayType) else field.dataType.simpleString()
        if nested:
            found |= declared_types(field.dataType, f"{path}.")
    return found


def json_documents(lines: DataFrame, line_files: list[str]) -> DataFrame:
    """``(file_name, text)``: each non-blank line of ``line_files``, and every other file as a whole."""
    by_line = F.col("file_name").isin(line_files)
    whole = lines.where(~by_line).groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    return lines.where(by_line & ~is_blank("line")).select("file_name", F.col("line").alias("text")).unionByName(
        whole.select("file_name", F.array_join(F.transform("lines", lambda line: line["line"]), "\n").alias("text"))
    )


def json_types(documents: DataFrame, declared: dict[str, T.StructType | str]) -> DataFrame:
    """A row per file and path of its JSON documents, with real and declared type and the values that break the latter.

    ``documents`` has ``file_name`` and ``text``; ``declared`` has the schema of a
    file by its name. Elements of a top-level array are records of their own. Keys
    of objects are joined by ``.``; arrays are values. Numbers of both kinds count
    as ``double``, other mixtures as ``string``. Documents that are not valid JSON,
    or have a record that is no object, are counted under an empty path.
    """
    value = whole_json_value(F.col("text"))
    records = F.when(value_type(value) == "array", F.try_variant_get(value, "$", "array<variant>")).otherwise(F.array(value))
    objects = F.forall("records", lambda record: F.coalesce(value_type(record) == "struct", F.lit(False)))
    read = documents.select("file_name", records.alias("records")).withColumn("whole", F.coalesce(objects, F.lit(False)))

    level = read.where("whole").select("file_name", F.lit("").alias("path"), F.explode("records").alias("value"))
    levels = []
    while not level.isEmpty():  # once for each level of nesting
        fields = level.select("file_name", F.col("path").alias("above"), F.explode(F.try_variant_get("value", "$", "map<string, variant>")))
        path = F.when(F.col("above") == "", F.col("key")).otherwise(F.concat_ws(".", "above", "key"))
        found = fields.select("file_name", path.alias("path"), "value", value_type(F.col("value")).alias("kind"))
        levels.append(found)
        level = found.where("kind = 'struct'").select("file_name", "path", "value")

    rows = [(name, path, kind) for name, schema in declared.items() for path, kind in declared_types(schema).items()]
    known = documents.sparkSession.createDataFrame(rows, "file_name string, path string, declared_type string")
    broken = read.where("not whole").groupBy("file_name").agg(F.count("*").alias("filled"))
    answer = broken.select(
        "file_name",
        F.lit("").alias("path"),
        F.lit(None).cast("string").alias("declared_type"),
        F.lit("broken").alias("real_type"),
        "filled",
        F.array().cast("array<string>").alias("misfits"),
    )
    if not levels:
        return answer
    values = reduce(DataFrame.unionByName, levels).join(F.broadcast(known), ["file_name", "path"], "left")
    kinds = F.array_sort(F.collect_set("kind"))
    common = F.when(F.size(kinds) == 1, kinds[0]).when(kinds == F.array(F.lit("bigint"), F.lit("double")), F.lit("double")).otherwise(F.lit("string"))
    misfit = F.when(F.col("kind") != F.col("declared_type"), F.to_json("value"))
    typed = values.groupBy("file_name", "path", "declared_type").agg(
        common.alias("real_type"), F.count("kind").alias("filled"), F.array_sort(F.collect_set(misfit)).alias("misfits")
    )
    return typed.unionByName(answer)
