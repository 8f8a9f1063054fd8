"""Dense global row numbers in a given order, without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.sources.tables import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in the low bits


def number_rows(rows: DataFrame, *order: str | Column, name: str = "row_number") -> DataFrame:
    """Adds a 0-based, gapless row number in the order of the given columns.

    The rows are range-partitioned and sorted; each one's number is its position within its
    partition plus the sizes of the partitions before it (one small row per partition).  The
    sorted rows are written to the shared checkpoint folder first, so that a lost executor
    cannot change a number that was already handed out.  Pass narrow rows: keys, no texts.
    Rows equal in all order columns get different numbers, in no promised order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumns({"_part": F.spark_partition_id(), "_position": position})
              .checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_position"))
            .drop("_part", "_position", "_start"))
