"""Streaming ingestion and reports over landing folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.feeds import FHV, FeedSpec, file_process_month
from meterline.operators.cleaning import METERED_DEFAULTS, NOT_COMPARED, positive_measures
from meterline.operators.conform import fhv_fact, metered_fact
from meterline.operators.joins import broadcast_if_small
from meterline.operators.reports import shared_trips_by_borough_from_counts
from meterline.functions.trips import SHARED_TRIP, hour_start
from meterline.sources.lines import LINE_KEY, classify_fhv_lines, number_lines
from meterline.schemas import FHV_FACT_COLUMNS, FHV_LANDING_SCHEMA, METERED_FACT_COLUMNS, ddl

#: Landed files that a micro-batch takes at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 100


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- for-hire landing files ------------------------------------------------------------


def landed_lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the lines of newly landed files, each file taken once, split like any text file.

    Columns ``_path``, ``file_name``, ``_split`` (start of the split) and ``line``; only
    ``\n`` ends a line. Lines are numbered per micro-batch (``number_lines``).
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )


def start_fhv_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    reject_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse for-hire files as they land: accepted rows to ``output_dir``, rejected lines to ``reject_dir``.

    Lines are numbered and parsed exactly as the batch quarantine does. Each
    micro-batch writes both outcomes under ``batch_id=<n>`` folders with
    overwrite, so a batch replayed after a failure rewrites the same files
    instead of adding copies; the checkpoint records which files were taken,
    so each landed file is processed once across restarts. Large files are
    split across tasks like any text input.
    """
    fields = FHV_LANDING_SCHEMA.fieldNames()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scanned = batch.withColumn("_id", F.monotonically_increasing_id()).persist()
        classified = classify_fhv_lines(number_lines(scanned)).where(F.col("outcome").isin("accepted", "rejected")).persist()
        try:
            classified.where(F.col("outcome") == "accepted").select(*fields, *LINE_KEY).write.mode("overwrite").parquet(
                f"{output_dir}/batch_id={batch_id}"
            )
            classified.where(F.col("outcome") == "rejected").select(*LINE_KEY, "line", "reason").write.mode("overwrite").parquet(
                f"{reject_dir}/batch_id={batch_id}"
            )
        finally:
            classified.unpersist()
            scanned.unpersist()

    writer = landed_lines_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    return _run(writer.option("checkpointLocation", checkpoint_dir), available_now)


def read_fhv_landing_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The parsed trip table written by the landing stream."""
    schema = T.StructType(list(FHV_LANDING_SCHEMA.fields) + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
    return spark.read.schema(schema).parquet(output_dir).select(*schema.fieldNames())


# --- facts maintained from a stream -----------------------------------------------------


def row_prints(columns) -> list[F.Column]:
    """Two 64-bit hashes that together tell rows with different values in ``columns`` apart, nulls included."""
    values = [part for name in columns for part in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(*values).alias("print"), F.xxhash64(F.lit("second"), *values).alias("print2")]


PRINTS = ["ProcessMonth", "print", "print2"]
#: Where stored rows lie: copies of a trip agree in both, so a batch looks for them nowhere else.
PLACE = ["ProcessMonth", "PickupDay"]


def cleaned_rows(trips: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows of a feed that pass its row rules, with their landed month, pickup day and prints.

    Pickups outside the landed month have day 0. Rows that are equal in every column except the landing file have equal prints.
    """
    rows = trips.withColumn("ProcessMonth", file_process_month("source_file"))
    if feed.metered:
        kept = rows.where(positive_measures() & feed.located()).fillna(METERED_DEFAULTS)
    else:
        kept = rows.where(feed.located())
    compared = [name for name in trips.columns if name not in NOT_COMPARED]
    in_month = F.year(feed.pickup) * 100 + F.month(feed.pickup) == F.col("ProcessMonth")
    day = F.when(in_month, F.dayofmonth(feed.pickup)).otherwise(0)
    return kept.select("*", day.alias("PickupDay"), *row_prints(compared))


def stored_batches(spark: SparkSession, folder: str, places: list[tuple]) -> dict[str, int]:
    """The folders that hold rows of some months and days, each with the number of the batch that stored it."""
    days: dict[int, list[str]] = {}
    for month, day in places:
        days.setdefault(month, []).append(str(day))
    found = {}
    for month, some in days.items():
        path = f"{folder}/ProcessMonth={month}/PickupDay={{{','.join(some)}}}/batch_id=*"
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        for status in pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []:
            found[status.getPath().toString()] = int(status.getPath().getName().removeprefix("batch_id="))
    return found


def store_new_rows(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Store the rows of a micro-batch that no earlier batch has stored, each once, and return them.

    Copies share their landed month and pickup day, so only the prints stored for
    those of the batch are read: however many batches came before, the work of one
    depends on the days it touches. No streaming state is kept. A repeated batch
    does not look at its own earlier output, and replaces it.
    """
    spark = batch.sparkSession
    places = [tuple(row) for row in batch.select(PLACE).distinct().collect()]  # 32 for each month, at most

    def read(stored: list[str]) -> DataFrame:
        if not stored:
            return spark.createDataFrame([], batch.schema)
        return spark.read.schema(batch.schema).option("basePath", folder).parquet(*stored).select(batch.columns)

    # Dealt out by print first: otherwise each scan task sorts all the rows it reads to find copies among them.
    rows = batch.repartition(*PRINTS).dropDuplicates(PRINTS)
    earlier = [path for path, number in stored_batches(spark, folder, places).items() if number < batch_id]
    if earlier:
        rows = rows.join(read(earlier).select(PRINTS), PRINTS, "left_anti")
    placed = rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", *PLACE)
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PLACE, "batch_id").parquet(folder)
    return read([path for path, number in stored_batches(spark, folder, places).items() if number == batch_id])


def start_fact_stream(
    spark: SparkSession,
    trips: DataFrame,
    feed: FeedSpec,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain a feed's fact (partitioned by ``ProcessMonth``) from a stream of landed rows.

    A late copy of a trip is recognised however long after its original it
    lands, also across restarts. ``read_fact_stream`` reads the fact.
    """
    cleaned = cleaned_rows(trips, feed)
    conform = metered_fact if feed.metered else fhv_fact
    fact = conform(cleaned, feed, carry=["PickupDay", "print", "print2"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, output_dir)

    return _run(fact.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), available_now)


def read_fact_stream(spark: SparkSession, output_dir: str, feed: FeedSpec) -> DataFrame:
    """The fact that a stream maintains, in its declared columns."""
    columns = [*(METERED_FACT_COLUMNS if feed.metered else FHV_FACT_COLUMNS), ("ProcessMonth", "int")]
    return spark.read.schema(ddl(columns)).parquet(output_dir).select(*(name for name, _ in columns))


# --- results that readers see whole -------------------------------------------------------


def publish(result: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's result beside the earlier ones; readers move to it once it is complete."""
    result.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def latest_published(spark: SparkSession, folder: str, before: float = float("inf")) -> str | None:
    """Where the newest complete result lies, of those that batches numbered below ``before`` published."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    numbers = [int(status.getPath().getParent().getName().removeprefix("batch_id=")) for status in found or []]
    latest = max((number for number in numbers if number < before), default=None)
    return None if latest is None else f"{folder}/batch_id={latest}"


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete result in a folder of published ones."""
    latest = latest_published(spark, folder)
    if latest is None:
        raise FileNotFoundError(f"nothing is published in {folder} yet")
    return spark.read.parquet(latest)


# --- hourly pickups ---------------------------------------------------------------------


def hourly_zone_pickups(trips: DataFrame, pickup: str, zone: str, span_start: str, span_end: str) -> DataFrame:
    """Trips per pickup hour and zone for pickups in ``[span_start, span_end)``; a null zone is a group.

    State is bounded by hours in the span times zones, so every row inside
    the span counts however late it arrives.
    """
    lo = F.expr(f"TIMESTAMP_NTZ '{span_start}'")
    hi = F.expr(f"TIMESTAMP_NTZ '{span_end}'")
    rows = trips.where((F.col(pickup) >= lo) & (F.col(pickup) < hi))
    return rows.groupBy(hour_start(pickup).alias("window_start"), F.col(zone).alias(zone)).agg(
        F.count(F.lit(1)).alias("trips")
    )


def start_complete_table(result: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Publish the whole current result table of an aggregating stream; ``read_latest`` reads it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, output_dir, batch_id)

    writer = result.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


# --- shared trips by borough, continuously ----------------------------------------------


def shared_pickups_stream(trips: DataFrame, feed: FeedSpec, bases: DataFrame | None = None) -> DataFrame:
    """``TaxiType``, ``PickupLocationId``, place and prints of a feed's shared trips, repeats included.

    For-hire trips take their base type from a static base dimension.
    """
    rows = cleaned_rows(trips, feed)
    conform = metered_fact if feed.metered else fhv_fact
    fact = conform(rows, feed, carry=["PickupDay", "print", "print2"]).where(F.col("TripType") == SHARED_TRIP)
    if feed.metered:
        return fact.select(F.lit(feed.label).alias("TaxiType"), "PickupLocationId", *PLACE, *PRINTS[1:])
    # A licence that is listed several times counts a trip once for each row.
    listed = bases.groupBy("BaseLicenseNumber", F.col("BaseType").alias("TaxiType")).agg(F.count("*").alias("_rows"))
    joined = fact.join(broadcast_if_small(listed), "BaseLicenseNumber", "inner")
    repeated = joined.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))))
    own = F.xxhash64("print", F.lit(feed.label), "TaxiType", F.col("TaxiType").isNull(), "_row").alias("print")
    return repeated.select("TaxiType", "PickupLocationId", *PLACE, own, "print2")


def start_shared_trips_by_borough_stream(
    streams: dict[FeedSpec, DataFrame],
    zones: DataFrame,
    bases: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the shared-trips-by-borough report current while the trip feeds stream in.

    Each micro-batch stores the shared trips that are new, and adds their counts per
    zone and taxi type to the totals of the batch before. The totals give the
    report, which is published whole under ``output_dir``; ``read_latest`` reads it.
    """
    parts = [shared_pickups_stream(df, feed, bases if feed is FHV else None) for feed, df in streams.items()]
    pickups = reduce(DataFrame.unionByName, parts)
    trips_dir, totals_dir = f"{checkpoint_dir}-trips", f"{checkpoint_dir}-totals"
    key = ["PickupLocationId", "TaxiType"]
    spark = zones.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, trips_dir)
        counts = new.groupBy(*key).agg(F.count("*").alias("n"))
        before = latest_published(spark, totals_dir, batch_id)
        if before:
            counts = counts.unionByName(spark.read.parquet(before)).groupBy(*key).agg(F.sum("n").alias("n"))
        publish(counts, totals_dir, batch_id)
        totals = spark.read.schema("PickupLocationId int, TaxiType string, n long").parquet(f"{totals_dir}/batch_id={batch_id}")
        publish(shared_trips_by_borough_from_counts(zones, totals), output_dir, batch_id)

    return _run(pickups.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), available_now)
