"""Removal of passages that an earlier document already has, by doubling window lengths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.llm.words import Words, slices
from lodgetext.session import ship_library


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    out, power, size, done = None, values, 1, 0
    while size <= width:
        if width & size:
            out = power if out is None else np.minimum(power[:max(0, len(out) - size)], out[size:])
            done += size
        power = np.minimum(power[:max(0, len(power) - size)], power[size:])
        size *= 2
    return out


def _anchored_windows(words: Words, length: int):
    """All windows of ``length`` words within one text: text, first word, anchor.

    A window's anchor is the least hash among its sequences of half the length.  Equal
    windows have equal anchors, so only windows with a repeated anchor can be repeated.
    """
    half = length // 2
    anchors = sliding_minimum(words.sequences(half), length - half + 1)
    counts = np.diff(words.texts)
    text = np.repeat(np.arange(len(counts)), counts)[:len(anchors)]
    start = np.arange(len(anchors)) - words.texts[:-1][text]
    inside = start + length <= counts[text]
    return text[inside], start[inside], anchors[inside], np.flatnonzero(inside)


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                text, _, anchor, _ = _anchored_windows(Words(some.column("text")), length)
                new = np.ones(len(text), bool)  # neighbouring windows mostly share their anchor
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                rows = some.select(["id", "key"]).take(pa.array(text[new]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(anchor[new].view(np.int64))], ["id", "key", "anchor"])

    return run


def _extend_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                words = Words(some.column("text"))
                text, start, anchor, at = _anchored_windows(words, length)
                repeated = np.zeros(len(text), bool)
                borders = np.searchsorted(text, np.arange(len(some) + 1))
                for k, wanted in enumerate(some.column("anchors")):
                    a, b = borders[k], borders[k + 1]
                    repeated[a:b] = np.isin(anchor[a:b].view(np.int64), wanted.values.to_numpy())
                rows = some.select(["id", "key"]).take(pa.array(text[repeated]))
                window = words.sequences(length)[at[repeated]]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(anchor[repeated].view(np.int64)), pa.array(window.view(np.int64)),
                     pa.array(start[repeated].astype(np.int32))], ["id", "key", "anchor", "window", "start"])

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                totals, removed, kept = [], [], []
                for text, copy, starts in zip(some.column("text"), some.column("copy").to_pylist(), some.column("starts")):
                    words = text.as_buffer().to_pybytes().split()
                    keep = np.ones(len(words), bool)
                    if copy and len(words) >= length:
                        keep[:] = False
                    elif starts.is_valid:
                        change = np.zeros(len(words) + 1, np.int32)
                        at = np.unique(starts.values.to_numpy())
                        change[at] += 1
                        change[at + length] -= 1
                        keep = np.cumsum(change)[:-1] == 0
                    totals.append(len(words))
                    removed.append(len(words) - int(np.count_nonzero(keep)))
                    kept.append(b" ".join(words if not removed[-1] else compress(words, keep.tolist())).decode())
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 50) -> DataFrame:
    """Drops each word within ``length`` words in a row that also start in a smaller id's text.

    Level-wise doubling: first, sequences of half the length that occur in more than one
    text are found.  Only windows around those are extended to the full length, and only
    full windows that occur in more than one document are compared by id.  At that length
    the search ends, since longer repeats cover no further word.  To keep the first level
    small, a window stands for itself by the least of its half-length hashes.
    Exact copies of a text are left out of the search and lose all words, if they have
    ``length`` words.

    One row per input row: ``id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by single spaces.  Words are runs of bytes other than ASCII white space; null
    text has none.  Rows that repeat an id are judged by their own text.  Rows without an id
    keep all words, and no other row loses words to them.
    """
    spark = docs.sparkSession
    ship_library(spark)
    if length < 2:
        raise ValueError("windows need two words at least")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()

    texts = staged(rows.select("id", "key", F.xxhash64(F.lit(1), "text").alias("key2")))
    originals = staged(texts.groupBy("key", "key2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                       .where("first < last").drop("last"))
    copies = staged(texts.join(originals, ["key", "key2"]).where("id > first").select("id", "key").distinct())

    anchors = rows.mapInArrow(_find_anchors(length), f"id {kind}, key long, anchor long")
    repeated = staged(anchors.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                      .where("low < high").select("anchor"))
    wanted = (anchors.join(repeated, "anchor").groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors"))
              .join(copies, ["id", "key"], "left_anti"))
    candidates = staged(rows.join(wanted, ["id", "key"]).select("id", "key", "text", "anchors"))

    windows = candidates.mapInArrow(_extend_anchors(length), f"id {kind}, key long, anchor long, window long, start int")
    earliest = staged(windows.groupBy("anchor", "window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                      .where("first < last").drop("last"))
    later = windows.join(earliest, ["anchor", "window"]).where("id > first")
    changes = staged(later.groupBy("id", "key").agg(F.collect_list("start").alias("starts"))
                     .withColumn("copy", F.lit(False))
                     .unionByName(copies.withColumns({"starts": F.lit(None).cast("array<int>"), "copy": F.lit(True)})))
    return (rows.join(changes, ["id", "key"], "left").select("id", "text", "copy", "starts")
            .mapInArrow(_remove(length), f"id {kind}, n_words long, n_removed long, kept string"))
