"""Loads that publish a month, the dimensions and the wide trips as one version of the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FEEDS
from meterline.months import Month
from meterline.plans.facts import feed_fact
from meterline.plans.loads import DIMENSION_TABLES, FACT_TABLES, LoadInterrupted, dimension_sources
from meterline.plans.marts import trip_details
from meterline.versions import Part, VersionedWarehouse, WarehouseVersion
from meterline.workspace import run_folder

DETAIL_TABLE = "TripDetails"


def load_version(
    spark: SparkSession,
    tables_dir,
    month,
    warehouse: VersionedWarehouse,
    load_id: str,
    in_window: bool = False,
    stop_after: int | None = None,
) -> int:
    """Load a month and publish it as a new version; the number of that version.

    A load with an id that is complete already does nothing more. ``in_window``
    keeps only trips that begin and end inside the month. ``stop_after`` stops the
    load on purpose after that many table writes, to exercise restarts.

    ``TripDetails`` gets the new month, and every other month again whose names a
    changed dimension may have touched.
    """
    month = Month.parse(month)
    done = warehouse.version_of_load(load_id)
    if done is not None:
        return done
    window = month if in_window else None
    writes: list[Callable[[], Part]] = [
        lambda table=table, rows=rows: warehouse.write(rows(), table) for table, rows in dimension_sources(spark, tables_dir).items()
    ]
    writes += [
        lambda feed=feed: warehouse.write(feed_fact(spark, tables_dir, feed, month, window), feed.fact_table, month) for feed in FEEDS
    ]
    written = _run(writes[:stop_after])
    if len(written) == len(writes):
        before = warehouse.version()
        months = [month.yyyymm]
        if any(_differs(warehouse, before, part) for part in written[: len(DIMENSION_TABLES)]):
            months += [known for known in before.months(DETAIL_TABLE) if known != month.yyyymm]
        new = {(part.table, part.month): part for part in written}
        parts = {(part.table, part.month): part for part in before.parts} | new
        stored = WarehouseVersion(spark, warehouse.root, before.number + 1, list(parts.values()))
        details = [lambda m=m: warehouse.write(trip_details(spark, stored, m), DETAIL_TABLE, m) for m in months]
        written += _run(details if stop_after is None else details[: stop_after - len(writes)])
    if stop_after is not None:
        raise LoadInterrupted(f"stopped after {len(written)} table writes")
    return warehouse.publish(load_id, written)


def _run(writes: list[Callable[[], Part]]) -> list[Part]:
    """Run independent table writes side by side; the first failure fails all."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [future.result() for future in [pool.submit(write) for write in writes]]


def _differs(warehouse: VersionedWarehouse, before: WarehouseVersion, part: Part) -> bool:
    """Whether a dimension that was just written has other rows than a version has."""
    if not any(known.table == part.table for known in before.parts):
        return True
    old = before.table(part.table)
    new = WarehouseVersion(warehouse.spark, warehouse.root, 0, [part]).table(part.table)
    counts = old.withColumn("_n", F.lit(1)).unionByName(new.withColumn("_n", F.lit(-1)))
    return not counts.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).isEmpty()


def version_contents(warehouse: VersionedWarehouse) -> DataFrame:
    """Rows that each version has of each table and landed month (null for dimensions)."""
    parts = []
    for number in range(1, warehouse.latest() + 1):
        version = warehouse.version(number)
        for table in (*DIMENSION_TABLES, *FACT_TABLES, DETAIL_TABLE):
            rows = version.table(table)
            month = F.col("ProcessMonth") if "ProcessMonth" in rows.columns else F.lit(None).cast("int")
            counted = rows.groupBy(month.alias("process_month")).agg(F.count("*").alias("rows"))
            parts.append(counted.select(F.lit(number).alias("version"), F.lit(table).alias("table_name"), "process_month", "rows"))
    return reduce(DataFrame.unionByName, parts)


def warehouse_versions(spark: SparkSession, tables_dir, stop_after: int = 5, warehouse: VersionedWarehouse | None = None) -> DataFrame:
    """Load two months, one of them also with a stop and once more with fewer trips; what each version holds."""
    wh = warehouse or VersionedWarehouse(spark, run_folder(spark, "warehouse_versions"))
    load_version(spark, tables_dir, "2024-01", wh, "january")
    try:
        load_version(spark, tables_dir, "2024-02", wh, "february", stop_after=stop_after)
    except LoadInterrupted:
        pass
    load_version(spark, tables_dir, "2024-02", wh, "february")
    load_version(spark, tables_dir, "2024-01", wh, "january")
    load_version(spark, tables_dir, "2024-02", wh, "february inside the month", in_window=True)
    return version_contents(wh)
