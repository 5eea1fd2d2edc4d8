"""Quarantines: keep the records that fit, set the others aside with a reason.

Spark's file readers can keep or drop malformed records but cannot divert
them, so a quarantine parses text lines itself (see ``records`` and
``lines``) and writes each run's rejected records to its own folder under a
reject location. Nothing is ever lost or counted twice: every non-blank line
is either accepted or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import FHV_LANDING_SCHEMA, REJECT_SCHEMA
from meterline.sources.lines import LINE_KEY, classify_fhv_lines
from meterline.sources.records import split_json_lines
from meterline.workspace import new_run_id


def quarantine_json_lines(lines: DataFrame, schema, reject_root: str, run_id: str | None = None, source_col: str = "file_name"):
    """Accepted rows of a JSON-lines input; rejected lines written to ``reject_root/run_id=<id>``.

    Returns ``(accepted, reject_folder)``. Rejected records carry
    ``source_path``, ``raw_record`` (the line verbatim) and ``reason``; they
    are written once, as JSON lines, before this returns.
    """
    run_id = run_id or new_run_id("reject")
    folder = f"{reject_root.rstrip('/')}/run_id={run_id}"
    split = split_json_lines(lines, schema, source_col=source_col)
    split.where(~F.col("accepted")).select("source_path", "raw_record", "reason").write.mode("errorifexists").json(folder)
    fields = [f.name for f in T.StructType.fromDDL(schema).fields] if isinstance(schema, str) else schema.fieldNames()
    accepted = split.where(F.col("accepted")).select(*fields)
    return accepted, folder


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One run's rejected records as a table (``source_path, raw_record, reason``)."""
    return spark.read.schema(REJECT_SCHEMA).json(folder)


_CLASSIFIED_SCHEMA = T.StructType(
    list(FHV_LANDING_SCHEMA.fields)
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def quarantine_fhv_lines(spark: SparkSession, lines: DataFrame, run_folder: str):
    """Strictly parse for-hire lines in one pass and store both outcomes.

    The classified lines are written once, partitioned by outcome, to
    ``run_folder``; accepted rows are read back from ``outcome=accepted`` and
    rejected lines (``file_name, line_no, line, reason``) live in
    ``outcome=rejected``; accepted rows do not repeat their text. Writing once both cuts the lineage and avoids a
    second parse. Returns ``(accepted, reject_folder)``.
    """
    classified = classify_fhv_lines(lines).where(F.col("outcome").isin("accepted", "rejected"))
    classified = classified.withColumn("line", F.when(F.col("outcome") == "rejected", F.col("line")))
    columns = [f.name for f in _CLASSIFIED_SCHEMA.fields]
    classified.select(*columns).write.mode("errorifexists").partitionBy("outcome").parquet(run_folder)
    stored = spark.read.schema(_CLASSIFIED_SCHEMA).parquet(run_folder)
    accepted = stored.where(F.col("outcome") == "accepted").select(*FHV_LANDING_SCHEMA.fieldNames(), *LINE_KEY)
    return accepted, f"{run_folder}/outcome=rejected"


def read_fhv_rejects(spark: SparkSession, run_folder: str) -> DataFrame:
    stored = spark.read.schema(_CLASSIFIED_SCHEMA).parquet(run_folder)
    return stored.where(F.col("outcome") == "rejected").select(*LINE_KEY, "line", "reason")
