"""The Parquet star schema: external tables in one catalog database.

Dimensions are replaced whole on every load. Facts are partitioned by
``ProcessMonth`` (the landed month, never the pickup month: one late row must
not replace another month), and a load replaces exactly its month, also when
the new data is empty.

New data is written in full to a folder of its own beside the old; then the two
change places by renaming. A load that fails while it computes or writes leaves
what is stored as it was, and rerunning it converges to the state of one clean
load. The replaced copy stays in a folder named ``_replaced-...``, which no
reader sees, until the storage's own retention removes it.

An existing folder is always registered before it is written to: appending
through ``saveAsTable`` to a location the catalog does not know replaces the
files there, which a fresh session with an in-memory catalog would do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.months import Month
from meterline.schemas import WAREHOUSE_DATABASE, ddl, names


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of a folder and the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def full_address(spark: SparkSession, path: str) -> str:
    """A path with its file system's prefix, as the catalog stores it."""
    hadoop_path, system = _file_system(spark, path.rstrip("/"))
    return hadoop_path.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()


def replace_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and put it in the place of the folder ``path`` once it is complete."""
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex[:12]
    loading = f"{parent}/_loading-{run}"
    df.write.parquet(loading)
    target, system = _file_system(spark, path)
    aside, _ = _file_system(spark, f"{parent}/_replaced-{run}")
    if system.exists(target) and not system.rename(target, aside):
        raise RuntimeError(f"could not move {path} aside")
    if not system.rename(_file_system(spark, loading)[0], target):
        system.rename(aside, target)
        raise RuntimeError(f"could not put the new data at {path}")


def describe_table(spark: SparkSession, qualified: str) -> DataFrame:
    """Columns, table type, provider and location of a table (``DESCRIBE TABLE EXTENDED``)."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")


def table_properties(spark: SparkSession, qualified: str) -> dict[str, str]:
    """``DESCRIBE TABLE EXTENDED`` as a dict (Type, Provider, Location, ...)."""
    rows = describe_table(spark, qualified).collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"] and r["data_type"] is not None}


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet data file exists under ``path`` (recursively)."""
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.parquet")
            .load(path)
            .select("path")
        )
        return listing.limit(1).count() > 0
    except Exception as exc:  # a missing folder reads as "no files"
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def register_external(spark: SparkSession, qualified: str, path: str, columns=None, partition_by: str | None = None) -> None:
    """Expose existing Parquet files as a table without rewriting them, then discover partitions.

    With ``columns`` the table gets that declared layout; without, Spark
    infers it from the files (a partition folder ``ProcessMonth=202401`` reads
    back as an int).
    """
    schema = f"({ddl(columns)})" if columns else ""
    parts = f"PARTITIONED BY ({partition_by})" if partition_by and columns else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} {schema} USING parquet {parts} LOCATION '{path}'")
    described = spark.sql(f"DESCRIBE TABLE {qualified}").collect()
    partitioned = any(r["col_name"] == "# Partition Information" for r in described)
    if partitioned and has_data_files(spark, path):
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def save_managed(df: DataFrame, qualified: str) -> None:
    """Create or replace a managed Parquet table: the catalog owns its files."""
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)


def save_external(df: DataFrame, qualified: str, path: str) -> None:
    """Create or replace an external Parquet table whose files live at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(qualified)


def drop_table(spark: SparkSession, qualified: str) -> None:
    """Drop a table: a managed table loses its files, an external table keeps them."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")


class Warehouse:
    """A catalog database whose tables live under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = WAREHOUSE_DATABASE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # -- naming -------------------------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def fact_path(self, table: str) -> str:
        return f"{self.root}/facts/{table}"

    def dimension_path(self, table: str) -> str:
        return f"{self.root}/dimensions/{table}"

    # -- catalog ------------------------------------------------------------------------

    def create(self) -> Warehouse:
        """Create the database if it is missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/{self.database}.db'")
        return self

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _check_location(self, table: str, path: str) -> None:
        if self.exists(table):
            location = table_properties(self.spark, self.qualified(table)).get("Location", "")
            if full_address(self.spark, location) != full_address(self.spark, path):
                raise ValueError(f"{self.qualified(table)} is registered at {location}, not {path}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # -- dimensions ---------------------------------------------------------------------

    def replace_dimension(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a dimension table and its files; publish it as a shared view."""
        path = self.dimension_path(table)
        self._check_location(table, path)
        replace_folder(df, path)
        if self.exists(table) and self.table(table).dtypes != df.dtypes:
            drop_table(self.spark, self.qualified(table))  # the files stay; the new columns are declared below
        register_external(self.spark, self.qualified(table), path, df.dtypes)
        self.spark.catalog.refreshTable(self.qualified(table))
        stored = self.table(table)
        stored.createOrReplaceGlobalTempView(table)
        return stored

    # -- facts --------------------------------------------------------------------------

    def ensure_fact_table(self, table: str, columns) -> None:
        """Create the month-partitioned fact table at its folder if missing, keeping stored months.

        A table the catalog already knows tracks its own partitions; only a
        newly registered folder needs its partitions discovered.
        """
        path = self.fact_path(table)
        if self.exists(table):
            self._check_location(table, path)
            return
        register_external(self.spark, self.qualified(table), path, columns, partition_by="ProcessMonth")

    def replace_fact_month(self, df: DataFrame, table: str, columns, month) -> None:
        """Replace partition ``month`` of a fact with ``df`` (its ProcessMonth, if any, is ignored)."""
        month = Month.parse(month)
        self.ensure_fact_table(table, columns)
        typed = [F.col(name).cast(kind).alias(name) for name, kind in columns if name != "ProcessMonth"]
        replace_folder(df.select(*typed), f"{self.fact_path(table)}/ProcessMonth={month.yyyymm}")
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS PARTITION (ProcessMonth = {month.yyyymm})")
        self.spark.catalog.refreshTable(self.qualified(table))

    def append_fact_month(self, df: DataFrame, table: str, columns, month) -> None:
        """Add rows to partition ``month`` without touching what is stored (registers the folder first)."""
        month = Month.parse(month)
        self.ensure_fact_table(table, columns)
        data = [name for name in names(columns) if name != "ProcessMonth"]
        view = f"meterline_append_{uuid.uuid4().hex[:12]}"
        df.select(*data).createOrReplaceTempView(view)
        try:
            select = ", ".join(f"`{name}`" for name in data)
            self.spark.sql(
                f"INSERT INTO {self.qualified(table)} PARTITION (ProcessMonth = {month.yyyymm}) SELECT {select} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def fact_month(self, table: str, month) -> DataFrame:
        """Stored rows of one month (partition-pruned)."""
        return self.table(table).where(F.col("ProcessMonth") == Month.parse(month).yyyymm)

    def publish_fact_view(self, table: str, month) -> DataFrame:
        """Point the shared view of a fact at its stored month, without ``ProcessMonth``."""
        view = self.fact_month(table, month).drop("ProcessMonth")
        view.createOrReplaceGlobalTempView(table)
        return view
