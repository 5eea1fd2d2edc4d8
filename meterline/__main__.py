"""Command line: run the monthly load or a report job on the cluster's Spark session.

    python -m meterline load --tables /shared/landing/tables --warehouse /shared/warehouse --month 2024-02
    python -m meterline report shared_trips_by_borough --tables /shared/landing/tables --month 2024-02 --out /shared/reports/sb
    spark-submit --py-files meterline.zip meterline/__main__.py load ...   (on a cluster)

``load`` writes the four dimensions and three fact months and prints rows per
table. ``report`` writes the report as Parquet to ``--out``,
reading stored months when ``--warehouse`` is given and landed rows otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from meterline.plans import loads, reports
from meterline.schemas import WAREHOUSE_DATABASE
from meterline.sources.landing import LandingFolder
from meterline.warehouse import Warehouse

REPORTS = {
    name: fn
    for name, fn in vars(reports).items()
    if inspect.isfunction(fn) and fn.__module__ == reports.__name__ and not name.startswith("_")
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load one month into the warehouse")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of landed tables (<name>.parquet)")
    source.add_argument("--landing", help="folder of landing files, read in place")
    load.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    load.add_argument("--database", default=WAREHOUSE_DATABASE)
    load.add_argument("--month", required=True, help="yyyymm or yyyy-mm")
    report = sub.add_parser("report", help="run one report job")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder of landed tables (<name>.parquet)")
    report.add_argument("--warehouse", help="read stored months from this warehouse root instead")
    report.add_argument("--database", default=WAREHOUSE_DATABASE)
    report.add_argument("--month", help="yyyymm or yyyy-mm, for one-month reports")
    report.add_argument("--out", required=True, help="write the report here as Parquet (overwrite)")
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"meterline-{args.command}").getOrCreate()
    if args.command == "load":
        wh = Warehouse(spark, args.warehouse, args.database)
        source = LandingFolder(args.landing) if args.landing else args.tables
        loads.monthly_warehouse_load(spark, source, args.month, wh).show(truncate=False)
        return 0
    job = REPORTS[args.name]
    source = Warehouse(spark, args.warehouse, args.database) if args.warehouse else args.tables
    kwargs = {}
    if args.month and "month" in inspect.signature(job).parameters:
        kwargs["month"] = args.month
    result = job(spark, source, **kwargs)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
