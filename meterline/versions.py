"""A warehouse that readers see in whole versions.

Each table of a load is written to a folder of its own, where no reader looks. When
all are complete, one rename publishes the list of folders that make up the next
version: the new ones, and those of the version before for everything else. A reader
holds on to the version it began with, a load that stops publishes nothing, and
earlier versions stay readable for as long as the storage keeps their folders.

    tables/<table>/ProcessMonth=<yyyymm>/load=<run>/   a month of a fact
    tables/<table>/load=<run>/                         a dimension
    versions/version=<n>/                              what version n consists of
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from meterline.months import Month
from meterline.workspace import new_run_id

_PART_SCHEMA = "load_id string, table_name string, process_month int, folder string"


@dataclass(frozen=True)
class Part:
    """A dimension, or one month of another table, and the folder that holds it."""

    table: str
    month: int | None
    folder: str


class WarehouseVersion:
    """One version of the warehouse, for reading. Report jobs take it as their source."""

    def __init__(self, spark: SparkSession, root: str, number: int, parts: list[Part]):
        self.spark, self.root, self.number, self.parts = spark, root, number, parts

    def table(self, name: str) -> DataFrame:
        """A table as this version has it; facts have their ``ProcessMonth`` last."""
        folders = [f"{self.root}/{part.folder}" for part in self.parts if part.table == name]
        if not folders:
            raise LookupError(f"version {self.number} has no table {name}")
        return self.spark.read.option("basePath", f"{self.root}/tables/{name}").parquet(*folders).drop("load")

    def months(self, name: str) -> list[int]:
        """The months that a table holds."""
        return sorted({part.month for part in self.parts if part.table == name and part.month is not None})


class VersionedWarehouse:
    """Tables under one root folder, published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def latest(self) -> int:
        """The number of the newest version; 0 before the first load."""
        pattern = self._path("versions/version=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return max((int(status.getPath().getName().removeprefix("version=")) for status in found), default=0)

    def version(self, number: int | None = None) -> WarehouseVersion:
        """A version by number, or the newest one."""
        number = self.latest() if number is None else number
        if not number:
            return WarehouseVersion(self.spark, self.root, 0, [])
        rows = self.spark.read.schema(_PART_SCHEMA).json(f"{self.root}/versions/version={number}").collect()
        return WarehouseVersion(self.spark, self.root, number, [Part(row[1], row[2], row[3]) for row in rows])

    def version_of_load(self, load_id: str) -> int | None:
        """The version that a completed load made; null if there is none."""
        if not self.latest():
            return None
        published = self.spark.read.schema(f"{_PART_SCHEMA}, version int").json(f"{self.root}/versions")
        return published.where(published["load_id"] == load_id).agg({"version": "min"}).first()[0]

    def write(self, df: DataFrame, table: str, month=None) -> Part:
        """Write a dimension, or one month of a table, without publishing it (its ProcessMonth, if any, is ignored)."""
        month = None if month is None else Month.parse(month).yyyymm
        place = f"tables/{table}/" if month is None else f"tables/{table}/ProcessMonth={month}/"
        folder = f"{place}load={new_run_id()}"
        df.drop("ProcessMonth").write.parquet(f"{self.root}/{folder}")
        return Part(table, month, folder)

    def append(self, load_id: str, df: DataFrame, table: str, month) -> int:
        """Add rows to a month of a table and publish them; the version that has them.

        An append with an id that is complete already adds nothing, and one that
        stopped midway left nothing that readers see: repeating either gives one copy.
        """
        done = self.version_of_load(load_id)
        return self.publish(load_id, [self.write(df, table, month)], replace=False) if done is None else done

    def publish(self, load_id: str, written: list[Part], replace: bool = True) -> int:
        """Make the parts of a load visible, in place of older ones of the same table and month; the new version.

        Without ``replace`` they join the older ones. If another load publishes at
        the same moment, its parts are kept.
        """
        while True:
            before = self.version()
            replaced = {(part.table, part.month) for part in written} if replace else set()
            parts = [part for part in before.parts if (part.table, part.month) not in replaced] + written
            rows = [(load_id, part.table, part.month, part.folder) for part in parts]
            ready = f"versions/_{new_run_id()}"
            self.spark.createDataFrame(rows, _PART_SCHEMA).coalesce(1).write.json(f"{self.root}/{ready}")
            if self._rename_if_new(ready, f"versions/version={before.number + 1}"):
                return before.number + 1

    def _rename_if_new(self, source: str, target: str) -> bool:
        """Rename a folder in one step, unless the new name is taken."""
        context = self.spark.sparkContext
        fs = context._jvm.org.apache.hadoop.fs
        rename = getattr(fs, "Options$Rename")
        options = context._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        files = fs.FileContext.getFileContext(self._path(source).toUri(), context._jsc.hadoopConfiguration())
        try:
            files.rename(self._path(source), self._path(target), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                return False
            raise
        return True
