"""Packing of tokenised documents into as few sequences of fixed capacity as possible."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgetext.operators.numbering import number_rows
from lodgetext.llm.tokenizers_io import TokenizerFile, word_encoder
from lodgetext.session import ship_library
from lodgetext.sources.tables import ensure_checkpoint_dir

SMALL_SHARE = 8   # pieces up to capacity / SMALL_SHARE are small
SIZE_GROUPS = 48  # groups of equal cardinality that large pieces are rounded up in


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text", remembered: int = 300_000) -> DataFrame:
    """Every whole text as token ids with a final ``end_id``, cut only where over ``capacity``.

    Rows: ``id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers).  Null is the empty text, which
    gives one piece that holds the end id alone.  Each Python worker keeps the ids of
    ``remembered`` strings; more cost memory and save encoding.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value, remembered)
        for batch in batches:
            for at in range(0, len(batch), 256):  # bounds the ids held at once
                some = batch.slice(at, 256)
                out: list[tuple] = []
                for key, ids in zip(some.column("id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    ids += end
                    out += [(key, k, k * capacity, len(part := ids[4 * k * capacity:4 * (k + 1) * capacity]) // 4, part)
                            for k in range(-(-len(ids) // (4 * capacity)))]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (
                    some.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary")


@dataclass
class PackingPlan:
    """Where the pieces go, for pieces numbered from the longest to the shortest.

    Pieces ``first[k]`` up to the next entry go to the sequences from ``sequence[k]`` on, one
    each, at ``offset[k]``.
    """

    capacity: int
    sequences: int = 0
    placed: list[tuple[int, int, int]] = field(default_factory=list)

    def place(self, first: int, sequence: int, offset: int) -> None:
        self.placed.append((first, sequence, offset))

    def arrays(self) -> np.ndarray:
        return np.array(sorted(self.placed), np.int64).reshape(-1, 3).T


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many pieces of each size fill a sequence best, with one of the largest size left.

    Exact for the given sizes: a bounded knapsack over the capacity.
    """
    used = [0] * len(sizes)
    start = next(k for k, n in enumerate(left) if n)
    used[start] = 1
    room = capacity - sizes[start]
    reach: list[tuple[int, int] | None] = [None] * (room + 1)  # filled -> last size, filled before
    full = np.zeros(room + 1, bool)
    full[0] = True
    for k in range(start, len(sizes)):
        for _ in range(min(left[k] - (k == start), room // sizes[k])):
            new = np.zeros_like(full)
            new[sizes[k]:] = full[:room + 1 - sizes[k]]
            new &= ~full
            if not new.any():
                break
            for x in np.flatnonzero(new).tolist():
                reach[x] = (k, x - sizes[k])
            full |= new
        if full[room]:
            break
    at = int(np.flatnonzero(full)[-1])
    while at:
        k, at = reach[at]
        used[k] += 1
    return used


def plan_packing(lengths: list[tuple[int, int]], capacity: int) -> PackingPlan:
    """Plans all sequences from the number of pieces of each length, longest first.

    Linear grouping: large pieces, in order of length, form groups of equal cardinality and
    are rounded up to the longest of their group.  Configurations of these few sizes are
    optimised and repeated as often as the groups last.  Then the actual lengths take the
    place of the rounded ones, and small pieces go to the tightest gap that holds them.
    The work depends on the capacity and the number of groups, not on the number of pieces.
    """
    plan = PackingPlan(capacity)
    starts = np.concatenate([[0], np.cumsum([n for _, n in lengths])]).tolist()
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # gap -> (sequence, how many)
    large = starts[sum(size * SMALL_SHARE > capacity for size, _ in lengths)]
    size_at = lambda piece: lengths[bisect_right(starts, piece) - 1][0]

    borders = sorted({large * k // SIZE_GROUPS for k in range(SIZE_GROUPS + 1)})
    nexts, left = borders[:-1], [b - a for a, b in zip(borders, borders[1:])]
    rounded = [size_at(a) for a in nexts]
    while any(left):
        used = best_configuration(rounded, left, capacity)
        times = min(n // u for n, u in zip(left, used) if u)
        runs = [(plan.sequences, times, 0)]  # sequences filled alike: first, how many, tokens in each
        for k, u in enumerate(used):
            for _ in range(u):
                runs = list(_fill(plan, runs, nexts[k], lengths, starts))
                nexts[k] += times
                left[k] -= times
        for first, many, filled in runs:
            gaps[capacity - filled].append((first, many))
        plan.sequences += times

    for k, (size, many) in enumerate(lengths):
        piece = max(starts[k], large)
        if starts[k + 1] <= large:
            continue
        gap = size
        while piece < starts[k + 1]:
            gap = next((g for g in range(gap, capacity + 1) if gaps[g]), None)
            rest = starts[k + 1] - piece
            if gap is None:  # no room left: open as many sequences as the rest needs
                gap, opened = capacity, -(-rest // (capacity // size))
                gaps[gap].append((plan.sequences, opened))
                plan.sequences += opened
            first, room = gaps[gap].pop()
            taken = min(room, rest)
            plan.place(piece, first, capacity - gap)
            piece += taken
            gaps[gap - size].append((first, taken))
            if taken < room:
                gaps[gap].append((first + taken, room - taken))
            gap = max(size, gap - size)
    return plan


def _fill(plan: PackingPlan, runs, piece: int, lengths, starts):
    """Adds the pieces from ``piece`` on, one to each sequence of the runs, at their actual lengths."""
    k = bisect_right(starts, piece) - 1
    for first, many, filled in runs:
        while many:
            while starts[k + 1] <= piece:
                k += 1
            taken = min(many, starts[k + 1] - piece)
            plan.place(piece, first, filled)
            yield first, taken, filled + lengths[k][0]
            piece, first, many = piece + taken, first + taken, many - taken


def pack_pieces(pieces: DataFrame, capacity: int, *order: str) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are numbered from the longest to the shortest; ``order`` names columns that
    identify them, so that one frequent length spreads over many tasks.  Spark's driver
    sees only how often each length occurs and plans from that.  Sequences have no gaps
    and no overlaps.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    ensure_checkpoint_dir(spark)
    numbered = number_rows(pieces, F.col("length").desc(), *order, name="_number")
    counts = sorted(((r["length"], r["count"]) for r in numbered.groupBy("length").count().collect()), reverse=True)
    if any(not 0 < size <= capacity for size, _ in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    shared = spark.sparkContext.broadcast(plan_packing(counts, capacity).arrays())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = shared.value
        for batch in batches:
            number = batch.column("_number").to_numpy()
            k = np.searchsorted(first, number, side="right") - 1
            kept = batch.drop_columns("_number")
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence[k] + number - first[k]), pa.array(offset[k])],
                [*kept.schema.names, "sequence_id", "offset"])

    schema = T.StructType([f for f in numbered.schema if f.name != "_number"]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(run, schema)
