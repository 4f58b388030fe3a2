"""Shared-folder storage for intermediate tables and for binary files that tasks write and read."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from cardledger.session import checkpoint_root, new_work_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder.

    A local session without a checkpoint folder gets a temporary one; on a
    cluster the folder must be set, because executors have no common disk.
    """
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        if not spark.sparkContext.master.startswith("local["):
            checkpoint_root(spark)  # says what is missing
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-ckpt-"))
    return new_work_dir(spark, name)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path (file, hdfs, s3, gs; bare paths are local) and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def python_tasks(spark: SparkSession, rows: int = 2000, size: str = "8m") -> None:
    """Prepare a session for Python tasks over texts.

    Bounds what a task holds at once, whatever the length of the texts, and lets workers
    that start from here on import this package from where the session's program found it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    spark.sparkContext.environment["ARROW_DEFAULT_MEMORY_POOL"] = "system"  # gives freed memory back at once
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), root])
