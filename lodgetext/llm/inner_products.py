"""Exact search for the largest inner products, by descending length and rotated partial sums."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.operators.numbering import number_rows
from lodgetext.session import ship_library

SEEDS = 4096                # longest vectors: they give the rotation and every query's first bound
LARGEST = 1 << 24           # components beyond this size could take a score out of 64 bits
LEAST_SLAB = 4096           # rows of a slab; slabs grow with the table, so that there are few ...
SLABS = 64
SLAB_VALUES = 1 << 24       # ... up to this number of components, which a task holds at once
_QUERIES, _CHUNK, _PAIRS = 256, 1024, 1 << 16
_ROUNDING = 1e-9            # of the product of both lengths; far above the error of a sum


def scaled_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``: every component x as the integer floor(scale * x).

    Rows without an id or a vector are left out, and so are vectors with a component that is
    null, not finite or beyond LARGEST after scaling.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def _of_length(vector: str, size: int) -> Column:
    return F.slice(F.concat(vector, F.array_repeat(F.lit(0), size)), 1, size).alias("vector")


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size).astype(np.int64)


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, equal ones by id, in this order."""
    order = np.lexsort((ids, -score, query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]


class _Rotated:
    """Vectors in the rotated space, with the length of what follows each cut."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray):
        size = len(rotation)
        self.cuts = sorted({0, size // 4, size // 2, size * 3 // 4, size})
        self.values = vectors @ rotation
        self.rest = {c: np.sqrt((self.values[:, c:] ** 2).sum(1)) for c in self.cuts}


def _ask_seeds(k: int, ids: np.ndarray, seeds: np.ndarray, slab_lengths: np.ndarray):
    """Adds to each query a lower bound of its k-th score and the number of slabs that can reach it."""
    lengths = np.sqrt((seeds.astype(float) ** 2).sum(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _QUERIES):
                some = batch.slice(at, _QUERIES)
                asked = _matrix(some.column("vector"), seeds.shape[1]).astype(float)
                length = np.sqrt((asked ** 2).sum(1))
                scores = asked @ seeds.T - _ROUNDING * np.outer(length, lengths)
                scores[some.column("id").to_numpy()[:, None] == ids] = -np.inf
                bound = np.partition(scores, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(some), -np.inf)
                reach = np.outer(length, slab_lengths) * (1 + _ROUNDING) >= bound[:, None]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(bound), pa.array(reach.sum(1).astype(np.int64))],
                    [*some.schema.names, "bound", "slabs"])

    return run


def _search_slab(ids: np.ndarray, vectors: np.ndarray, rotated: _Rotated, asking: np.ndarray,
                 asked: np.ndarray, bound: np.ndarray, rotation: np.ndarray, k: int):
    """Best pairs (query, row, score) of some queries in one slab, whose rows are in descending length."""
    own = _Rotated(asked, rotation)
    bound = bound.copy()
    query, row, score = (np.zeros(0, np.int64) for _ in range(3))
    for first in range(0, len(ids), _CHUNK):
        chunk = slice(first, first + _CHUNK)
        # No later row is longer, so queries that this length cannot lift are done.
        live = np.flatnonzero(own.rest[0] * rotated.rest[0][first] * (1 + _ROUNDING) >= bound)
        if not len(live):
            break
        slack = _ROUNDING * np.outer(own.rest[0][live], rotated.rest[0][chunk]) - bound[live, None]
        partial = np.zeros(slack.shape)
        hopeful = np.ones(slack.shape, bool)
        for a, b in pairwise(own.cuts):
            partial += own.values[live, a:b] @ rotated.values[chunk, a:b].T
            hopeful = partial + np.outer(own.rest[b][live], rotated.rest[b][chunk]) + slack >= 0
            if hopeful.mean() < 1 / 16:     # cheaper to check these pairs than to add more parts
                break
        i, j = np.nonzero(hopeful)
        i, j = live[i], j + first
        other = asking[i] != ids[j]
        i, j = i[other], j[other]
        exact = [np.einsum("ij,ij->i", asked[i[p:p + _PAIRS]], vectors[j[p:p + _PAIRS]])
                 for p in range(0, len(i), _PAIRS)]
        query, row, score = (np.concatenate(x) for x in ((query, i), (row, j), (score, *exact)))
        kept = _best(query, score, ids[row], k)
        query, row, score = query[kept], row[kept], score[kept]
        full = np.flatnonzero(np.bincount(query, minlength=len(bound)) == k)
        bound[full] = np.maximum(bound[full], score[np.searchsorted(query, full, "right") - 1])
    return query, row, score


def _search(k: int, rotation: np.ndarray):
    """Reads slab after slab: first its rows, which are held, then its queries, which are not."""
    size = len(rotation)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, held, parts = None, None, []
        for batch in batches:
            kind = batch.column("slab").to_numpy() * 2 + batch.column("asks").to_numpy()
            for a, b in pairwise([0, *np.flatnonzero(np.diff(kind)) + 1, len(batch)]):
                some = batch.slice(a, b - a)
                if kind[a] // 2 != slab:
                    slab, held, parts = kind[a] // 2, None, []
                if kind[a] % 2 == 0:
                    parts.append((some.column("id").to_numpy(), _matrix(some.column("vector"), size)))
                    continue
                if held is None:
                    ids, vectors = (np.concatenate(x) for x in zip(*parts))
                    held, parts = (ids, vectors, _Rotated(vectors, rotation)), []
                for at in range(0, len(some), _QUERIES):
                    asking = some.slice(at, _QUERIES)
                    names = asking.column("id").to_numpy()
                    query, row, score = _search_slab(*held, names, _matrix(asking.column("vector"), size),
                                                     asking.column("bound").to_numpy(), rotation, k)
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": names[query], "id": held[0][row], "score": score})

    return run


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the highest inner product, exactly.

    Both hold a whole-number ``id`` and an integer ``vector``, as ``scaled_vectors`` gives them.  The
    rows are sorted by descending length and cut into slabs.  The longest ones give each query
    a first lower bound of its k-th score; a slab that the bound proves too short is not
    searched.  Within a slab, products are summed up along the singular directions of the
    longest vectors, the strongest first, and a pair is dropped once its partial sum plus the
    product of both remaining lengths (Cauchy-Schwarz) stays below the bound.  What is left is
    computed in integers.

    One row per query and rank from 1: ``query_id``, ``rank``, ``id``, ``score``; fewer than ``k`` if
    there are fewer rows.  Equal scores go by the smaller id.  A query is not compared with rows
    of its own id; of several queries with one id, the greatest vector counts.  Repeated rows
    of ``vectors`` count each.  A missing component of a shorter vector counts as zero.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    total, size = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = max(size, 1)
    rows = vectors.select("id", _of_length("vector", size)).withColumn("length", F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    slab_rows = max(1, min(max(LEAST_SLAB, total // SLABS), SLAB_VALUES // size))
    slabs = number_rows(rows, F.desc("length"), "id").withColumn("slab", F.floor(F.col("row_number") / slab_rows))
    seeds = slabs.where(F.col("row_number") < SEEDS).select("id", "vector").toArrow().combine_chunks()
    # One number per slab: at most SLABS, or one for each SLAB_VALUES components.
    lengths = np.sqrt([r[1] for r in slabs.groupBy("slab").agg(F.max("length")).orderBy("slab").collect()])

    seed_ids = seeds["id"].to_numpy()
    seed_vectors = _matrix(pa.concat_arrays(seeds["vector"].chunks), size) if len(seeds) else np.zeros((0, size), np.int64)
    rotation = np.linalg.svd(seed_vectors.astype(float), full_matrices=len(seeds) < size)[2].T if len(seeds) else np.eye(size)

    asked = (queries.groupBy("id").agg(F.max("vector").alias("vector")).select("id", _of_length("vector", size))
             .mapInArrow(_ask_seeds(k, seed_ids, seed_vectors, lengths),
                         "id long, vector array<int>, bound double, slabs long").where("slabs > 0"))
    both = slabs.select("slab", F.lit(0).alias("asks"), "row_number", "id", "vector", F.lit(None).cast("double").alias("bound")).unionByName(
        asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1)).alias("slab"), F.lit(1).alias("asks"),
                     F.lit(0).cast("long").alias("row_number"), "id", "vector", "bound"))
    found = staged(both.repartition("slab").sortWithinPartitions("slab", "asks", "row_number")
                   .mapInArrow(_search(k, rotation), "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
