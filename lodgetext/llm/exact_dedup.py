"""Exact duplicates by sorting the corpus by content and comparing neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged, without
from lodgetext.session import ship_library

LEADING_CHARACTERS = 32


def fold_ascii_case(column: str):
    """The text with A-Z in lower case and everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(F.col(column), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the runs of equal neighbouring texts of one sorted partition."""
    part = TaskContext.get().partitionId()
    last, run = None, -1
    for batch in batches:
        text = batch.column("content")
        if not len(text):
            continue
        new = np.ones(len(text), dtype=bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_py() != last
        runs = run + np.cumsum(new)
        last, run = text[-1].as_py(), int(runs[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(np.full(len(text), part, np.int32)),
             pa.array(runs.astype(np.int64)), pa.array(new)], ["id", "digest", "part", "run", "first"])


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """Groups rows whose whole texts are equal (A-Z and a-z alike; null counts as empty).

    Sampled splitters range-partition the rows by their content: its first characters, then
    a digest, then the id, so that splitters stay small and one group of copies may span
    many partitions.  Each partition is sorted externally, which puts equal texts side by
    side, and neighbours are compared in full.  Runs that continue across a partition border
    are joined through the first and last digest of each partition.

    Returns one row per input row: ``id``, ``keep_id`` (the ``smallest`` or ``largest`` id
    of the group), ``group_size``, ``kept`` (true for exactly one row of each group, also
    when rows repeat an id) and ``digest`` (SHA-256 of the normalised text).
    Null ids come last; a group has a null ``keep_id`` only if it has no other id.
    """
    ship_library(docs.sparkSession)
    id_order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    order = ["head", "digest", id_order]
    content = docs.select(F.col(id_col).alias("id"), fold_ascii_case(text_col).alias("content"))
    content = content.select("*", F.substring("content", 1, LEADING_CHARACTERS).alias("head"),
                             F.sha2("content", 256).alias("digest"))
    id_type = content.schema["id"].dataType.simpleString()
    rows = staged(content.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("id", "digest", "content")
                  .mapInArrow(_mark_runs, f"id {id_type}, digest string, part int, run long, first boolean"))

    by_part = Window.orderBy("part")
    so_far = by_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = rows.groupBy("part").agg(
        (F.max("run") + 1).alias("runs"), F.min_by("digest", "run").alias("opens"),
        F.max_by("digest", "run").alias("closes"))
    edges = edges.withColumn("continues", F.coalesce(
        F.col("opens") == F.lag("closes").over(by_part), F.lit(False)))
    edges = edges.select("part", "continues", (
        F.sum(F.col("runs") - F.col("continues").cast("long")).over(so_far) - F.col("runs")).alias("start"))
    grouped = rows.join(F.broadcast(edges), "part").select(
        "id", "digest", (F.col("start") + F.col("run")).alias("group"),
        (F.col("first") & ~(F.col("continues") & (F.col("run") == 0))).alias("kept"))
    best = F.min("id") if keep == "smallest" else F.max("id")
    groups = grouped.groupBy("group").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Written out, the few real groups meet the rows in a join that can split a large group.
    groups = staged(groups.where("group_size > 1"))
    single = F.col("group_size").isNull()
    return grouped.join(groups, "group", "left").select(
        "id", F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "kept", "digest")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without exact copies: one id of each group of equal texts stays.

    Rows that repeat both an id and its text stay once; rows without an id all stay.
    """
    found = staged(find_exact_copies(docs, id_col, text_col, keep).where("NOT kept"))
    repeated = not found.where("id = keep_id").isEmpty()
    rows = docs.dropDuplicates([id_col, text_col]) if repeated else docs
    return without(rows, found.where("id != keep_id").select("id"), id_col)
