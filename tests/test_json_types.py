"""Types of JSON paths against Python's own JSON reader."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql.types import StructType

from meterline.plans.landing import LOOKUP_SCHEMAS, lookup_json_types
from meterline.sources.json_types import declared_types, json_documents, json_types

KINDS = {dict: "struct", list: "array", int: "bigint", float: "double", bool: "boolean", str: "string"}


def expected(rows, line_files, schemas):
    """The same answer, one value at a time. ``rows``: file name, line number and line."""
    files, documents = defaultdict(list), []
    for name, number, line in rows:
        files[name].append((number, line))
    for name, lines in files.items():
        texts = [line for _, line in sorted(lines)]
        documents += [(name, text) for text in texts if text.strip()] if name in line_files else [(name, "\n".join(texts))]
    values, broken = defaultdict(list), defaultdict(int)

    def enter(name, prefix, record):
        for key, value in record.items():
            values[name, prefix + key].append(value)
            if isinstance(value, dict):
                enter(name, f"{prefix}{key}.", value)

    for name, text in documents:
        try:
            read = json.loads(text)
        except ValueError:
            read = None
        records = read if isinstance(read, list) else [read]
        if all(isinstance(record, dict) for record in records):
            for record in records:
                enter(name, "", record)
        else:
            broken[name] += 1
    answer = {(name, ""): (None, "broken", count, []) for name, count in broken.items()}
    for (name, path), found in values.items():
        found = [value for value in found if value is not None]
        kinds = {KINDS[type(value)] for value in found}
        real = kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"
        declared = declared_types(schemas[name]).get(path) if name in schemas else None
        misfits = {json.dumps(v, separators=(",", ":"), ensure_ascii=False) for v in found if declared and KINDS[type(v)] != declared}
        answer[name, path] = (declared, real, len(found), sorted(misfits))
    return answer


def as_dict(df):
    return {(row[0], row[1]): tuple(row)[2:] for row in df.collect()}


def test_lookup_files(spark, tables):
    rows = [tuple(row) for row in spark.read.parquet(f"{tables}/lookup_lines.parquet").select("file_name", "line_no", "line").collect() if row[0].endswith(".json")]
    found = as_dict(lookup_json_types(spark, tables))
    assert found == expected(rows, ["rate_codes.json", "payment_types.json"], LOOKUP_SCHEMAS)
    assert any(row[1] == "broken" for row in found.values()) and any(row[3] for row in found.values())


def test_nested_mixed_and_broken_documents(spark):
    lines = ['{"a": 1, "b": {"c": [1], "d.e": null}}', '{"a": 2.5, "b": {"c": "x", "f": {"g": true}}}', '{"a": "é", "b": 7}', "[1]", '{"a": 1}]', " ", "[]", "{}"]
    rows = [("lines", i, line) for i, line in enumerate(lines)]
    rows += [("whole", 2, '{"a": -3}]'), ("whole", 1, '[{"a": 4},'), ("cut", 1, '[{"a": 4},'), ("mixed", 1, '[{"a": 4}, 5]')]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    schemas = {"lines": StructType.fromDDL("a bigint, b struct<c: string>")}
    assert as_dict(json_types(json_documents(df, ["lines"]), schemas)) == expected(rows, ["lines"], schemas)
    assert json_types(json_documents(df.limit(0), ["lines"]), schemas).count() == 0
