"""Reading the input tables and checking their shape before any job starts."""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingColumnError(ValueError):
    """Raised when an input lacks a required column; no Spark job has run yet."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table; filters and projections reach the scan.

    A small table stored as one large row group scans as one task.  Sessions that read such
    tables can set ``lodgetext.minScanPartitions``; its rows are then dealt out to that many
    tasks, which costs a shuffle.  By default nothing is shuffled.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    least = int(spark.conf.get("lodgetext.minScanPartitions", "0"))
    return df.repartition(least) if 0 < df.rdd.getNumPartitions() < least else df


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that the path names."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the pattern whose write was completed."""
    files, where = _file_system(spark, f"{pattern}/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in files.globStatus(where) or [])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for those that the calling run has written itself."""
    files, where = _file_system(spark, path)
    files.delete(where, True)


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Fail fast, from the schema alone, if any of the columns is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"input lacks required column(s): {', '.join(missing)}")
    return df


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts: the session's ``spark.checkpoint.dir``.

    Without that setting, local sessions use their warehouse folder.  On a cluster, executors
    would write to disks of their own, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_lodgetext")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; reuse the session's if it has one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of a job, so that no earlier output is ever overwritten."""
    base = (out_dir or (work_root(spark) + "/runs")).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Adds a dense 0-based row number in the input's partition order, materialised once.

    For inputs without a key.  Each row's position inside its partition comes from
    ``monotonically_increasing_id``; partition offsets are prefix sums of per-partition
    counts (one small row per partition).  The result is checkpointed to the shared
    checkpoint folder so the numbers never change when the plan is recomputed.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_pos")).cast("long"))
    return out.drop("_pid", "_pos", "_off").checkpoint()
