"""Intermediate results of long jobs in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.sources.tables import ensure_checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame) -> DataFrame:
    """Writes the rows to the checkpoint folder and cuts their lineage there.

    Later steps survive lost executors without repeating earlier ones.  The shuffle files
    behind the rows are removed at once, so a job's disk use is that of its largest step
    and not the sum of all.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEANUP, before)


MOST_BROADCAST_IDS = 1_000_000


def without(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not in the one column of ``ids``; rows without an id stay.

    Up to MOST_BROADCAST_IDS ids go to every task, which spares the shuffle of the rows; more
    are joined.
    """
    listed = staged(ids.toDF("_id").where("_id IS NOT NULL").distinct())
    few = listed.limit(MOST_BROADCAST_IDS + 1).count() <= MOST_BROADCAST_IDS
    return rows.join(F.broadcast(listed) if few else listed, rows[id_col] == F.col("_id"), "left_anti")
