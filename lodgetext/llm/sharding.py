"""Reproducible shuffling of a corpus into shards by a permutation of its row numbers."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.operators.numbering import number_rows

ROUNDS = 6


def permute(numbers: DataFrame, column: str, count: int, seed: int) -> DataFrame:
    """Replaces numbers of [0, a*b) by their image under a keyed Feistel permutation.

    ``a`` is the square root of ``count``, rounded up, and ``b`` the least number with
    ``a * b >= count``.  A number splits into a digit below ``a`` and one below ``b``; in
    each round one digit is shifted by a keyed hash of the other, which can be undone.
    """
    a, b = _digits(count)
    out = numbers.withColumns({"_left": F.expr(f"{column} div {b}"), "_right": F.col(column) % b})
    for k in range(ROUNDS):
        to, by, size = ("_left", "_right", a) if k % 2 == 0 else ("_right", "_left", b)
        shift = F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col(by)), F.lit(size))
        out = out.withColumn(to, (F.col(to) + shift) % size)
    return out.withColumn(column, F.col("_left") * b + F.col("_right")).drop("_left", "_right")


def _digits(count: int) -> tuple[int, int]:
    a = max(1, isqrt(count - 1) + 1)
    return a, -(-count // a)


def longest_walk(spark, count: int, seed: int) -> int:
    """How often ``permute`` must be repeated at most until every number is below ``count``.

    The permutation also covers fewer than sqrt(count) numbers from ``count`` on.  All of
    them are followed until none is left outside, so the answer is exact.
    """
    a, b = _digits(count)
    outside = spark.range(count, a * b).withColumnRenamed("id", "n")
    steps = 0
    while not outside.isEmpty():
        steps += 1
        outside = permute(outside, "n", count, seed).where(F.col("n") >= count)
    return steps


def shuffle_into_shards(rows: DataFrame, shards: int, *order: str, seed: int = 42) -> DataFrame:
    """Deals all rows out to ``shards`` shards in a reproducible random order.

    Rows are numbered in the order of the given columns (which should identify them); the
    number goes through a Feistel permutation with cycle walking, and the image ``position``
    gives ``shard = position % shards`` and ``slot = position div shards``.  Shard sizes
    differ by one at most, slots have no gaps, and anyone who knows a row's number, the row
    count and the seed can compute where it lies.  Equal rows (in all order columns) take
    different places.  An empty table stays empty; nulls sort first and count as values.

    Adds ``row_number``, ``position``, ``shard`` and ``slot`` to the columns of ``rows``.
    Pass the keys and what else is narrow; ``write_shards`` fetches whole rows.
    """
    numbered = number_rows(rows, *order)
    count = numbered.count()
    if count == 0:
        return numbered.selectExpr("*", "row_number AS position", "0 AS shard", "row_number AS slot")
    walked = permute(numbered.withColumn("position", F.col("row_number")), "position", count, seed)
    for _ in range(longest_walk(rows.sparkSession, count, seed)):
        again = permute(walked.withColumn("_next", F.col("position")), "_next", count, seed)
        walked = again.withColumn("position", F.when(F.col("position") < count, F.col("position"))
                                  .otherwise(F.col("_next"))).drop("_next")
    return walked.selectExpr("*", f"CAST(position % {shards} AS INT) AS shard",
                             f"position div {shards} AS slot")


def write_shards(placed: DataFrame, rows: DataFrame, key: str, path: str) -> None:
    """Writes whole rows as Parquet, one folder per shard, in slot order within each file.

    ``placed`` is the result of ``shuffle_into_shards`` for the unique ``key`` of ``rows``.
    A shard may span several files, so its size is not bound to one task.
    """
    (rows.join(placed.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
