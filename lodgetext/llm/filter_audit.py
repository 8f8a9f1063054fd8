"""How five document filters interact: what each removes at every place of every order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.session import ship_library

FILTERS = "ABCDE"           # few words, repetitive, capitals, symbols, copy of an earlier text
COPY = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
_SPACE = " \t\n\x0b\f\r"

# Bit s of a document's word is set if the document survives the filters of subset s.
_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_text_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 100 words; B: fewer than 80% of the words are distinct; C: more than 10% of the
    characters are capitals A to Z; D: holds one of ``#$%&*|``.  Words are runs between ASCII
    white space.
    """
    bare = F.btrim(text, F.lit(_SPACE))
    words = F.split(bare, r"[ \t\n\x0B\f\r]+")
    count = F.when(bare == "", 0).otherwise(F.size(words))
    distinct = F.when(bare == "", 0).otherwise(F.size(F.array_distinct(words)))
    fails = [count < 100, 100 * distinct < 80 * count,
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """One row per document: ``id``, ``part`` and ``failed``, the bits of the filters it fails.

    A null text counts as empty, a null part as the empty string.  Filter E fails a document
    whose text equals that of a smaller id; rows that repeat the smallest id pass it, and so
    do rows without an id.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        failed_text_filters(text).alias("failed"),
        F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2")))
    # Written out before the join, so that the rows of a frequent text can be split.
    repeated = staged(rows.groupBy("key", "key2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                      .where("first < last").drop("last"))
    copy = F.when(F.col("id") > F.col("first"), COPY).otherwise(0)
    return rows.join(repeated, ["key", "key2"], "left").select("id", "part", (F.col("failed") + copy).alias("failed"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words of one weight become their sum bits, of the same weight, and their carry
    bits, of twice the weight; so all 32 positions are added at once.
    """
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * n:]])
        total += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        part = parts.indices.to_numpy(zero_copy_only=False)
        words = _WORDS[batch.column("failed").to_numpy()]
        marks = [np.ones(len(part), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=len(parts.dictionary)))
        for name, rows in zip(parts.dictionary, np.split(order, ends[:-1])):
            kept, good, toxic = (positional_counts(words[rows[m[rows]]]) for m in marks)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([name.as_py()] * SUBSETS, pa.string()), "subset": np.arange(SUBSETS, dtype=np.int32),
                "kept": kept, "good": good, "toxic": toxic})


def _report(table: pa.Table) -> pa.Table:
    """All orders and steps of one part, from the survivors of each subset of filters."""
    table = table.sort_by("subset")
    kept, good, toxic = (table[c].to_pylist() for c in ("kept", "good", "toxic"))
    rows, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = kept[before] - kept[after]
            shapley[name] += removed
            rows.append({
                "part": table["part"][0].as_py(), "filter_order": "".join(order), "step": step,
                "kept": kept[after], "removed": removed, "redundant": kept[0] - kept[own] - removed,
                "unique_fails": kept[SUBSETS - 1 - own] - kept[-1],
                "good_lost": good[before] - good[after], "toxic_lost": toxic[before] - toxic[after]})
            before = after
    for row in rows:
        row["shapley"] = shapley[row["filter_order"][row["step"] - 1]]
    types = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
    return pa.table({c: pa.array([r[c] for r in rows], types.get(c, pa.int64())) for c in rows[0]})


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """What each filter removes at each step of each order, per part of the documents.

    Each document becomes a 32-bit word with one bit for every subset of the filters that it
    survives.  Tasks add up the words position by position; these 32 counts per part, of all,
    good and toxic documents, give every order without applying it.

    ``labels`` (``id_col``, ``quality``, ``toxic``) covers some documents; 1 marks good and toxic
    ones, and a document with several rows has the marks of all.  One row per part, order and
    step, zeros included: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its
    filter, but were removed before), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` by it, and ``shapley``, what its filter removes summed over all orders.
    No documents give no rows.
    """
    ship_library(docs.sparkSession)
    marks = labels.where(f"`{id_col}` IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    marked = failed_filters(docs, id_col, text_col, part_col).join(marks, "id", "left").select(
        "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    counts = (marked.mapInArrow(_count_survivors, "part string, subset int, kept long, good long, toxic long")
              .groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("kept", "good", "toxic"))))
    return counts.groupBy("part").applyInArrow(_report, _REPORT)
