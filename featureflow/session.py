"""Session-level helpers: table loading and the shared scratch folder."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write their own tables put them here, because on a cluster this
    folder is visible to every executor and survives the loss of any of them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # One machine runs every executor, so a folder on it is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featureflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/featureflow/{job}/{uuid.uuid4().hex}"


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames and RDDs that are no longer in use.

    It does so when the driver collects its garbage, which may take longer than the executors' disks last.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
