"""Session helpers: time zone and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and windows are UTC-based."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, staging and lake tables below it, so that a
    lost executor can recompute from files every node can read.  Only a session
    with a ``local`` master gets a fresh temporary folder when none is set; on a
    cluster each node would write to its own disk, so that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = tempfile.mkdtemp(prefix="sluice-checkpoints-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint base."""
    return f"{checkpoint_base(spark)}/sluice/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then share one computation, survive lost executors and see the
    table's true size.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
