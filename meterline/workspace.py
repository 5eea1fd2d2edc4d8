"""Where jobs write: a run folder under the cluster's shared checkpoint folder.

Jobs that stage, export, quarantine or store data need a location every
executor can reach. The session names it in ``spark.checkpoint.dir`` (or
``SparkContext.setCheckpointDir``); jobs read it from there. Only when it is
unset (a local session, a test) does this module pick a folder under the
session's warehouse directory and register it as the checkpoint folder, so
``DataFrame.checkpoint()`` works too. Each run gets its own new subfolder, so
nothing is ever cleared or overwritten across runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse.rstrip('/')}/_meterline_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_id(prefix: str = "run") -> str:
    return f"{prefix}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work area."""
    return f"{checkpoint_root(spark)}/meterline/{job}/{new_run_id()}"


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh run folder and read it back.

    Later steps then neither recompute it nor depend on executors that computed it.
    """
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
