"""Clustering of text vectors: validation, k-means, silhouettes, DBSCAN, PCA and a forest.

Exact silhouettes and exact DBSCAN need every pairwise distance.  They are computed over
*blocks*: points are hashed into blocks of bounded size, every (block, block) pair becomes
one group of a grouped-map stage, and each task computes the block pair's distances tile by tile
with NumPy and emits only aggregates: distance sums or neighbour counts per point, or few links
for each dense point.  No row-per-pair table is ever materialised, each task's memory is bounded
by the block size, and the quadratic work is spread over the cluster.  Blocks are much larger than
tiles, as every point is sent once per block.  For tables where
quadratic work is unaffordable there are the sampled silhouette (a seeded sample scored
against all points, with the sample broadcast) and LSH-based approximate DBSCAN, which compares
only points of the same hash bucket, in the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.operators.features import unit_hash
from lodgetext.operators.labelling import fence
from lodgetext.operators.numbering import number_rows
from lodgetext.session import ship_library
from lodgetext.sources.tables import ensure_checkpoint_dir

BLOCK_SIZE = 98_304     # points that a task gets from either side of a block pair
BLOCK_SUMS = 10_000_000     # distance sums that a task holds for either side, if blocks of a quarter allow it
SAMPLE_TILE = 512       # points compared with a whole sample at once
TILE = 2048             # points of either side whose distances are in memory at once
BUCKET_SIZE = 2048      # points of a hash bucket up to which it shares a task with others
NOISE = -1
TREES = 100
TREE_ROWS = 1_000_000   # rows times trees of a forest that is fitted at once


def valid_vectors(df: DataFrame, key: str = "vec_id", vec: str = "embedding") -> DataFrame:
    """Rows with a non-null, finite vector of the most common length, as array<double>.

    The most common length comes from a grouped count over lengths (a handful of rows).
    """
    sizes = (df.where(F.col(vec).isNotNull()).groupBy(F.size(vec).alias("n")).count()
             .orderBy(F.desc("count"), F.asc("n")).limit(1).collect())
    if not sizes:
        return df.select(key, F.col(vec).cast("array<double>").alias("vec")).limit(0)
    dim = int(sizes[0]["n"])
    finite = F.forall(F.col(vec), lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    out = df.where(F.col(vec).isNotNull() & (F.size(vec) == dim) & finite)
    others = [c for c in df.columns if c not in (key, vec)]
    # The fence keeps later vector UDFs (and the filters the optimiser infers from them)
    # above this validity filter, so they never see a null or malformed vector.
    return fence(out.select(key, F.col(vec).cast("array<double>").alias("vec"), *others))


def as_vector(df: DataFrame, src: str = "vec", out: str = "features") -> DataFrame:
    """Adds an ML vector column.  The conversion is guarded against null arrays because the
    optimiser may evaluate it inside filters it pushes below the validity filter."""
    return df.withColumn(out, F.when(F.col(src).isNotNull(), array_to_vector(F.col(src))))


# --- k-means -----------------------------------------------------------------------------------


def fit_kmeans(points: DataFrame, k: int, seed: int = 42) -> KMeansModel:
    """Euclidean k-means (k-means|| init) until no centre moves, however many passes it takes.

    Each pass lowers the cost, so this ends; the tolerance only covers rounding in the sums.
    """
    data = as_vector(points)
    return KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-9, featuresCol="features",
                  predictionCol="cluster").fit(data)


def kmeans_assign(model: KMeansModel, points: DataFrame, key: str = "vec_id") -> DataFrame:
    out = model.transform(as_vector(points))
    return out.select(key, F.col("cluster").cast("int"), *[c for c in points.columns
                                                           if c not in (key, "cluster")])


# --- block pairs ---------------------------------------------------------------------------------


def _with_blocks(points: DataFrame, n_points: int, block_size: int, key: str) -> tuple[DataFrame, int]:
    """Hash points into blocks of at most about ``block_size``; small inputs still get enough
    blocks for the block pairs to occupy every core."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n_points / block_size), math.ceil(2 * math.sqrt(cores)))
    blocks = min(blocks, max(1, n_points))
    b = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")
    return points.withColumn("_block", b), blocks


def _pair_groups(points: DataFrame, blocks: int, cols: list[str]):
    """Each point once for every pair of blocks that its own belongs to: groups without a join,
    in which every two points meet exactly once.  Nearly every group gets a task of its own."""
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    placed = points.select("_block", other, *cols).withColumns(
        {"_bl": F.least("_block", "_other"), "_br": F.greatest("_block", "_other")})
    return placed.repartition(2 * blocks * (blocks + 1), "_bl", "_br").groupBy("_bl", "_br")


def _sides(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two blocks of a group, and whether they are different ones."""
    low, high = pdf["_bl"].iloc[0], pdf["_br"].iloc[0]
    return pdf[pdf["_block"] == low], pdf[pdf["_block"] == high], low != high


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows of a and b, computed in double precision."""
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :]
    sq -= 2.0 * a @ b.T
    return np.sqrt(np.maximum(sq, 0.0, out=sq), out=sq)


def _tiles(left: pd.DataFrame, right: pd.DataFrame):
    """Slices of both sides that together cover every pair, with the distances between their points."""
    if left.empty or right.empty:
        return
    a, b = _stack(left["vec"]), _stack(right["vec"])
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            yield slice(i, i + TILE), slice(j, j + TILE), _distances(a[i:i + TILE], b[j:j + TILE])


def _silhouette_sums(clusters: list[np.ndarray], key: str):
    """Per point of a block pair, the summed distances to every cluster of every labelling."""
    starts = np.cumsum([0, *map(len, clusters)])

    def members(labels: np.ndarray) -> np.ndarray:
        found = np.zeros((len(labels), starts[-1]))
        for j, names in enumerate(clusters):
            found[np.arange(len(labels)), starts[j] + np.searchsorted(names, labels[:, j])] = 1
        return found

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, different = _sides(pdf)
        if left.empty or right.empty:
            return pd.DataFrame({key: pd.Series([], dtype="int64"), "sums": pd.Series([], dtype="object")})
        sides = (left, right) if different else (left,)
        keys, other_keys = left[key].to_numpy(), right[key].to_numpy()
        labels, other_labels = np.stack(left["labels"].to_numpy()), np.stack(right["labels"].to_numpy())
        sums = [np.zeros((len(side), starts[-1])) for side in sides]
        for i, j, d in _tiles(left, right):
            if not different:
                d[keys[i, None] == other_keys[None, j]] = 0.0
            sums[0][i] += d @ members(other_labels[j])
            if different:
                sums[1][j] += d.T @ members(labels[i])
        return pd.concat([pd.DataFrame({key: side[key].to_numpy(), "sums": list(found)})
                          for side, found in zip(sides, sums)], ignore_index=True)

    return run


def _point_silhouettes(clusters: list[np.ndarray], sizes: list[np.ndarray]):
    """Each point's silhouette per labelling, from its summed distances."""
    starts = np.cumsum([0, *map(len, clusters)])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            sums, labels = np.stack(pdf["sums"].to_numpy()), np.stack(pdf["labels"].to_numpy())
            found, rows = np.zeros(labels.shape), np.arange(len(pdf))
            for j, (names, size) in enumerate(zip(clusters, sizes)):
                own = np.searchsorted(names, labels[:, j])
                total = sums[:, starts[j]:starts[j + 1]]
                others = total / size
                others[rows, own] = np.inf
                a, b = total[rows, own] / np.maximum(size[own] - 1, 1), others.min(axis=1)
                top = np.maximum(a, b)
                usable = (size[own] > 1) & (top > 0) & np.isfinite(b)
                found[usable, j] = (b - a)[usable] / top[usable]
            yield pd.DataFrame({"s": list(found)})

    return run


def silhouettes(points: DataFrame, label_cols: list[str], key: str = "vec_id",
                block_size: int | None = None) -> list[tuple[int, int, float | None]]:
    """Exact mean Euclidean silhouette of several labellings of the same points at once.

    ``points`` holds a unique key, vec and one integer column per labelling.  Returns, per
    labelling, (points, clusters, silhouette); the silhouette is None unless 2 <= clusters <=
    points-1.  All labellings share one pass over the distance blocks, each distance is
    computed once, and a block pair returns one row of sums per point.
    """
    ship_library(points.sparkSession)
    pts = points.select(key, "vec", F.array(*[F.col(c).cast("int") for c in label_cols])
                        .alias("labels")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pts.count()
        if n == 0:
            return [(0, 0, None) for _ in label_cols]
        # One row per cluster and labelling.
        counts = sorted(pts.select(F.posexplode("labels").alias("j", "c")).groupBy("j", "c").count().collect())
        clusters = [np.array([r["c"] for r in counts if r["j"] == j]) for j in range(len(label_cols))]
        sizes = [np.array([r["count"] for r in counts if r["j"] == j]) for j in range(len(label_cols))]
        most = max(BLOCK_SIZE // 4, min(BLOCK_SIZE, BLOCK_SUMS // sum(map(len, clusters))))
        blocked, blocks = _with_blocks(pts, n, block_size or most, key)
        sums = _pair_groups(blocked, blocks, [key, "vec", "labels"]).applyInPandas(
            _silhouette_sums(clusters, key), f"{key} long, sums array<double>")
        added = sums.groupBy(key).agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        scores = added.join(pts.select(key, "labels"), key).mapInPandas(_point_silhouettes(clusters, sizes), "s array<double>")
        means = scores.agg(*[F.avg(F.col("s")[j]) for j in range(len(label_cols))]).first()
        return [(n, len(c), float(means[j]) if 2 <= len(c) <= n - 1 else None) for j, c in enumerate(clusters)]
    finally:
        pts.unpersist()


def silhouette_sampled(points: DataFrame, label_col: str, key: str = "vec_id",
                       sample_size: int = 2000, seed: int = 42) -> tuple[int, int, int, float | None]:
    """Silhouette of a seeded sample of points, each scored exactly against all points.

    The sample is the points with the smallest seeded hash of the key (a top-n, so at least
    ``sample_size`` points, or all of them); it is broadcast, bounded by ``sample_size``.
    Every partition of the full table adds its distance sums per (sample point, cluster).
    """
    spark = points.sparkSession
    ship_library(spark)
    pts = points.select(key, "vec", F.col(label_col).cast("int").alias("label"))
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pts.count()
        k = pts.select(F.count_distinct("label")).first()[0]
        sample = (pts.withColumn("_h", unit_hash(F.col(key), seed)).orderBy("_h", key)
                  .limit(sample_size).collect())
        s_keys = np.array([r[key] for r in sample])
        s_vecs = np.array([r["vec"] for r in sample], dtype=np.float64)
        s_lab = np.array([r["label"] for r in sample])
        bc = spark.sparkContext.broadcast((s_keys, s_vecs))

        def partial(batches):
            keys, vecs = bc.value
            sums: dict[int, np.ndarray] = {}    # per cluster, each sampled point's distances and their number
            for pdf in batches:
                for at in range(0, len(pdf), SAMPLE_TILE):
                    part = pdf.iloc[at:at + SAMPLE_TILE]
                    d, lab = _distances(vecs, _stack(part["vec"])), part["label"].to_numpy()
                    own = keys[:, None] == part[key].to_numpy()[None, :]
                    d[own] = 0.0
                    for c in np.unique(lab):
                        m = lab == c
                        found = np.stack([d[:, m].sum(1), (~own[:, m]).sum(1)])
                        sums[c] = sums[c] + found if c in sums else found
            for c, (total, count) in sums.items():
                yield pd.DataFrame({"_i": np.arange(len(keys)), "cluster": int(c), "_sum": total, "_n": count.astype("int64")})

        sums = pts.mapInPandas(partial, "_i int, cluster int, _sum double, _n long")
        per = sums.groupBy("_i", "cluster").agg(F.sum("_sum").alias("s"), F.sum("_n").alias("n"))
        per = per.collect()
        bc.unpersist()
        own: dict[int, tuple[float, int]] = {}
        other: dict[int, float] = {}
        for r in per:
            i = r["_i"]
            if r["cluster"] == s_lab[i]:
                own[i] = (r["s"] / r["n"] if r["n"] else 0.0, r["n"])
            elif r["n"]:
                m = r["s"] / r["n"]
                other[i] = min(other.get(i, math.inf), m)
        vals = []
        for i in range(len(s_keys)):
            a, n_own = own.get(i, (0.0, 0))
            b = other.get(i)
            if n_own == 0 or b is None:
                vals.append(0.0)
            else:
                vals.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
        ok = 2 <= k <= n - 1
        return n, int(k), len(s_keys), (float(np.mean(vals)) if ok and vals else None)
    finally:
        pts.unpersist()


# --- DBSCAN --------------------------------------------------------------------------------------


def _pairs(src, dst, **more) -> pd.DataFrame:
    return pd.DataFrame({"src": np.asarray(src, np.int64), "dst": np.asarray(dst, np.int64), **more})


def _near(eps: float):
    """Gives, per tile of a block pair, its slices of both sides and which of their points lie within eps."""
    def tiles(pdf: pd.DataFrame, left: pd.DataFrame, right: pd.DataFrame):
        for i, j, distances in _tiles(left, right):
            yield i, j, distances <= eps

    return tiles


def _near_in_bucket(eps: float | None):
    """As ``_near``, but only pairs that share the cell of the group's hash table and that of no earlier one."""
    def tiles(pdf: pd.DataFrame, left: pd.DataFrame, right: pd.DataFrame):
        if left.empty or right.empty:
            return
        table = int(pdf["_table"].iloc[0])
        cells, other_cells = np.stack(left["_cells"].to_numpy()), np.stack(right["_cells"].to_numpy())
        for i, j, distances in _tiles(left, right):
            a, b = cells[i], other_cells[j]
            near = a[:, table, None] == b[None, :, table]
            if eps is not None:
                near &= distances <= eps
            at, to = np.nonzero(near)
            seen = np.zeros(len(at), bool)
            for earlier in range(table):
                seen |= a[at, earlier] == b[to, earlier]
            near[at[seen], to[seen]] = False
            yield i, j, near

    return tiles


def _neighbour_pairs(near, key: str):
    """Ordered pairs of the points of a group that are near each other."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, different = _sides(pdf)
        keys, other_keys, out = left[key].to_numpy(), right[key].to_numpy(), [_pairs([], [])]
        for i, j, close in near(pdf, left, right):
            at, to = np.nonzero(close)
            src, dst = keys[i][at], other_keys[j][to]
            out += [_pairs(src, dst), _pairs(dst, src)] if different else [_pairs(src, dst)]
        return pd.concat(out, ignore_index=True)

    return run


def _neighbour_counts(near, key: str):
    """Neighbours that each point of a group has on the other side."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, different = _sides(pdf)
        counts, other_counts = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
        for i, j, close in near(pdf, left, right):
            counts[i] += close.sum(1)
            if different:
                other_counts[j] += close.sum(0)
        found = [pd.DataFrame({"src": left[key].to_numpy(), "deg": counts})]
        if different:
            found.append(pd.DataFrame({"src": right[key].to_numpy(), "deg": other_counts}))
        found = pd.concat(found, ignore_index=True)
        return found[found["deg"] > 0]

    return run


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all points after every point of ``a`` was linked to its partner in ``b``.

    A root is the first point of a connected set; on entry and on return every root is its own.
    """
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _core_links(near, key: str):
    """One link for each core point of a group, to the first one that it is connected with there, and
    the core neighbours of the other points, which have few."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, different = _sides(pdf)
        shift = len(left) if different else 0   # place of the right side's points among all
        points = pd.concat([left, right]) if different else left
        keys, core, roots = points[key].to_numpy(), points["core"].to_numpy(bool), np.arange(len(points))
        out = []
        for i, j, close in near(pdf, left, right):
            places, others = np.arange(len(left))[i], np.arange(len(right))[j] + shift
            for some, more, links in ((places, others, close), (others, places, close.T))[:1 + different]:
                border = np.flatnonzero(~core[some])
                if len(border):
                    at, to = np.nonzero(links[border] & core[more])
                    out.append(_pairs(keys[some[border[at]]], keys[more[to]], core=False))
            inner, outer = places[core[places]], others[core[others]]
            if len(np.unique(roots[np.append(inner, outer)])) > 1:
                apart = close & (roots[places][:, None] != roots[others]) & core[places][:, None] & core[others]
                at, to = np.nonzero(apart)
                roots = _join_roots(roots, places[at], others[to])
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pd.concat([*out, _pairs(keys[linked], keys[roots[linked]], core=True)], ignore_index=True)

    return run


def exact_neighbours(points: DataFrame, eps: float, key: str = "vec_id",
                     block_size: int = BLOCK_SIZE // 4) -> DataFrame:
    """All ordered pairs (src, dst) at Euclidean distance <= eps, self pairs included."""
    ship_library(points.sparkSession)
    blocked, blocks = _with_blocks(points.select(key, "vec"), max(points.count(), 1), block_size, key)
    return _pair_groups(blocked, blocks, [key, "vec"]).applyInPandas(
        _neighbour_pairs(_near(eps), key), "src long, dst long")


def _linked_cores(points: DataFrame, groups, near, min_samples: int, key: str) -> tuple[DataFrame, DataFrame]:
    """Core points (``c``) and the links (``src``, ``dst``, ``core``) that clusters need, without all pairs.

    Neighbours are counted inside the groups that ``groups`` makes of points and columns.  A second pass
    returns, per group, one link for each core point and the core neighbours of other points: fewer than
    ``min_samples`` each.
    """
    ensure_checkpoint_dir(points.sparkSession)
    counted = groups(points, [key, "vec"]).applyInPandas(_neighbour_counts(near, key), "src long, deg long")
    core = counted.groupBy("src").agg(F.sum("deg").alias("deg")).where(F.col("deg") >= min_samples).select(F.col("src").alias("c"))
    core = core.checkpoint()
    marked = points.join(core, F.col(key) == F.col("c"), "left").withColumn("core", F.col("c").isNotNull())
    links = groups(marked, [key, "vec", "core"]).applyInPandas(_core_links(near, key), "src long, dst long, core boolean")
    return core, links.checkpoint()


def exact_core_links(points: DataFrame, eps: float, min_samples: int, key: str = "vec_id",
                     block_size: int = BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Core points and links of exact DBSCAN, see ``_linked_cores``."""
    ship_library(points.sparkSession)
    blocked, blocks = _with_blocks(points.select(key, "vec"), max(points.count(), 1), block_size, key)
    return _linked_cores(blocked, lambda rows, cols: _pair_groups(rows, blocks, cols), _near(eps), min_samples, key)


def _with_cells(points: DataFrame, eps: float, key: str, tables: int, projections: int, seed: int) -> DataFrame:
    """Adds each point's cell in every hash table (``_cells``)."""
    def hashed(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            vectors = _stack(pdf["vec"])
            pick = np.random.default_rng(seed)
            directions = pick.normal(size=(vectors.shape[1], tables * projections))
            cells = np.floor(vectors @ directions / (2 * eps) + pick.random(tables * projections)).astype(np.int64)
            factors = pick.integers(1 << 62, size=projections) * 2 + 1
            names = (cells.reshape(len(pdf), tables, projections) * factors).sum(axis=2)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "vec": pdf["vec"], "_cells": list(names)})

    ship_library(points.sparkSession)
    return points.select(key, "vec").mapInPandas(hashed, f"{key} long, vec array<double>, _cells array<long>")


def _bucket_groups(cells: DataFrame, cols: list[str], n_points: int, block_size: int):
    """Each point once per hash table, together with the points of its bucket.

    Buckets of up to BUCKET_SIZE points share a group with others; those of more than ``block_size``
    are compared in pairs of blocks.
    """
    shared = min(BUCKET_SIZE, block_size)
    placed = cells.select(*cols, "_cells", F.posexplode("_cells").alias("_table", "_cell"))
    large = (cells.select(F.posexplode("_cells").alias("_table", "_cell")).groupBy("_table", "_cell").count()
             .where(F.col("count") > shared).select("_table", "_cell", F.ceil(F.col("count") / block_size).alias("_blocks")))
    lots = max(1, math.ceil(n_points / shared))
    block = F.when(F.col("_blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64(cols[0]), "_blocks"))
    lot = F.when(F.col("_blocks").isNull(), F.pmod(F.xxhash64("_cell"), F.lit(lots))).otherwise(F.col("_cell"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_blocks", F.lit(1)) - 1))
    return (placed.join(F.broadcast(large), ["_table", "_cell"], "left")
            .select(*cols, "_cells", "_table", lot.alias("_lot"), F.col("_blocks").isNull().alias("_small"),
                    block.alias("_block"), others.alias("_other"))
            .withColumns({"_bl": F.least("_block", "_other"), "_br": F.greatest("_block", "_other")})
            .groupBy("_table", "_small", "_lot", "_bl", "_br"))


def lsh_candidates(points: DataFrame, eps: float, key: str = "vec_id", tables: int = 12,
                   projections: int = 3, seed: int = 42, within: float | None = None,
                   block_size: int = BUCKET_SIZE) -> DataFrame:
    """Pairs (src < dst) of points that share a bucket in at least one hash table, each once;
    with ``within``, only those at most so far apart.

    A bucket is a cell of a grid over ``projections`` random directions, twice ``eps`` wide.
    Two points at distance ``eps`` share a cell along one direction with probability 0.61,
    and so a bucket of at least one table with 1 - (1 - 0.61 ** projections) ** tables: 0.95
    by default, and more for closer points.  Small buckets are compared many at a time, large
    ones in pairs of blocks, so a task's memory is bounded by the block size.
    """
    cells = _with_cells(points, eps, key, tables, projections, seed)
    return _bucket_groups(cells, [key, "vec"], points.count(), block_size).applyInPandas(
        _neighbour_pairs(_near_in_bucket(within), key), "src long, dst long").where("src < dst")


def lsh_neighbours(points: DataFrame, eps: float, key: str = "vec_id", **options) -> DataFrame:
    """Ordered pairs (src, dst) within eps, self pairs included, found among ``lsh_candidates``.

    The work grows with the candidate pairs, not with all pairs; about one in twenty of the
    neighbours at distance ``eps`` is missed, and fewer of the closer ones.
    """
    near = lsh_candidates(points, eps, key, within=eps, **options)
    turned = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = near.select(F.explode(F.array(F.struct("src", "dst"), turned)).alias("p"))
    selves = points.select(F.col(key).alias("src"), F.col(key).alias("dst"))
    return both.select("p.src", "p.dst").unionByName(selves)


def lsh_core_links(points: DataFrame, eps: float, min_samples: int, key: str = "vec_id", tables: int = 12,
                   projections: int = 3, seed: int = 42, block_size: int = BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Core points and links of DBSCAN over the pairs of ``lsh_neighbours``, which are never stored;
    see ``_linked_cores``."""
    cells, n_points = _with_cells(points, eps, key, tables, projections, seed), points.count()
    return _linked_cores(cells, lambda rows, cols: _bucket_groups(rows, cols, n_points, block_size),
                         _near_in_bucket(eps), min_samples, key)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest member id) of every vertex of an undirected edge list.

    Min-label propagation with pointer jumping: each round every vertex takes the smallest
    label among itself and its neighbours, then the label of its label, which shortens
    long chains geometrically.  Each round's labels are checkpointed to the shared
    checkpoint folder so the lineage stays short.  Rounds go on until no label changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    e = e.persist(StorageLevel.MEMORY_AND_DISK)
    labels = edges.select(F.col("src").alias("v")).unionByName(
        edges.select(F.col("dst").alias("v"))).distinct().withColumn("label", F.col("v"))
    labels = labels.checkpoint()
    try:
        while True:
            proposals = e.join(labels, e["src"] == labels["v"]).select(
                F.col("dst").alias("v"), F.col("label"))
            new = labels.unionByName(proposals).groupBy("v").agg(F.min("label").alias("label"))
            new = new.checkpoint()  # a join of stored rows can split the label of a large component
            hop = new.select(F.col("v").alias("_l"), F.col("label").alias("_ll"))
            new = (new.join(hop, new["label"] == hop["_l"], "left")
                   .select("v", F.least(F.col("label"), F.coalesce("_ll", "label")).alias("label")))
            new = new.checkpoint()
            changed = new.join(labels.withColumnRenamed("label", "old"), "v") \
                .where(F.col("label") != F.col("old")).limit(1).count()
            labels = new
            if changed == 0:
                return labels
    finally:
        e.unpersist()


def cluster_numbers(components: DataFrame) -> DataFrame:
    """``label`` and ``cluster``: the labels' numbers in ascending order, from 0."""
    numbered = number_rows(components.select("label").distinct(), "label", name="cluster")
    return numbered.select("label", F.col("cluster").cast("int"))


def dbscan(points: DataFrame, eps: float, min_samples: int, key: str = "vec_id",
           neighbours: DataFrame | None = None, approximate: bool = False) -> DataFrame:
    """DBSCAN labels (key, cluster): -1 is noise, clusters numbered by smallest core id.

    A point's neighbours are the points within eps, itself included; core points have at
    least ``min_samples``.  Core points linked by neighbour pairs form clusters; a non-core
    point with a core neighbour joins the lowest-numbered such cluster.  ``approximate`` looks for
    neighbours in hash buckets only; ``neighbours`` gives their ordered pairs, self pairs included.
    """
    ensure_checkpoint_dir(points.sparkSession)
    if neighbours is None:
        core, links = (lsh_core_links if approximate else exact_core_links)(points, eps, min_samples, key)
    else:
        pairs = neighbours.checkpoint()
        core = (pairs.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") >= min_samples)
                .select(F.col("src").alias("c")).checkpoint())
        links = (pairs.join(core, pairs["dst"] == core["c"]).drop("c")
                 .join(core, F.col("src") == F.col("c"), "left").select("src", "dst", F.col("c").isNotNull().alias("core")))
    selves = core.select(F.col("c").alias("src"), F.col("c").alias("dst"))
    comps = connected_components(links.where("core").select("src", "dst").unionByName(selves))
    ids = cluster_numbers(comps)
    core_cluster = comps.join(ids, "label").select(F.col("v").alias(key), "cluster")
    border = (links.where("NOT core").join(core_cluster.withColumnRenamed(key, "dst"), "dst")
              .groupBy(F.col("src").alias(key)).agg(F.min("cluster").alias("bc")))
    out = (points.select(key).join(core_cluster, key, "left").join(border, key, "left")
           .select(key, F.coalesce("cluster", "bc", F.lit(NOISE)).cast("int").alias("cluster")))
    return out.checkpoint()


# --- PCA and the cluster forest -----------------------------------------------------------------


def pca_2d(points: DataFrame, key: str = "vec_id", keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """Centred coordinates on the two leading principal axes, each axis oriented so that its
    largest-magnitude component is positive."""
    data = as_vector(points)
    centred = StandardScaler(withMean=True, withStd=False, inputCol="features",
                             outputCol="_c").fit(data).transform(data)
    model = PCA(k=2, inputCol="_c", outputCol="_p").fit(centred)
    pc = model.pc.toArray()
    signs = [1.0 if pc[np.argmax(np.abs(pc[:, j])), j] >= 0 else -1.0 for j in range(2)]
    proj = model.transform(centred).withColumn("_a", vector_to_array("_p"))
    return proj.select(key, (F.col("_a")[0] * signs[0]).alias("x"),
                       (F.col("_a")[1] * signs[1]).alias("y"),
                       *[c for c in keep if c in points.columns])


def fit_cluster_forests(train: DataFrame, label_col: str, classes: list[int], trees: int = TREES,
                        max_depth: int = 30, seed: int = 42, tree_rows: int = TREE_ROWS):
    """Forest from vectors to cluster ids, as one or more smaller forests that have ``trees`` in all.

    Trees grow with the rows and are built on the driver, so the more rows there are, the fewer trees
    are fitted at once.  Use up each forest before taking the next.  Labels are re-indexed to 0..k-1.
    """
    idx = (F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)) - 1)
    data = as_vector(train).withColumn("_y", idx.cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    at_once = max(1, min(trees, tree_rows // max(data.count(), 1)))
    for done in range(0, trees, at_once):
        yield RandomForestClassifier(numTrees=min(at_once, trees - done), maxDepth=max_depth,
                                     featureSubsetStrategy="sqrt", impurity="gini", seed=seed + done,
                                     featuresCol="features", labelCol="_y").fit(data)
    data.unpersist()


def forest_votes(model, df: DataFrame, key: str = "vec_id") -> DataFrame:
    """Each row's class probabilities, summed over the trees of a forest."""
    return model.transform(as_vector(df)).select(key, F.transform(
        vector_to_array("probability"), lambda p: p * model.getNumTrees).alias("votes"))


def voted_clusters(votes: DataFrame, classes: list[int], key: str = "vec_id") -> DataFrame:
    """The class with the most votes over all forests, the first one on ties."""
    total = votes.groupBy(key).agg(F.array(*[F.sum(F.col("votes")[j]) for j in range(len(classes))]).alias("votes"))
    place = F.array_position("votes", F.array_max("votes")).cast("int")
    return total.select(key, F.element_at(F.array(*[F.lit(c) for c in classes]), place).alias("predicted"))


def assign_nearest(points: DataFrame, centroids: list[tuple[int, list[float]]],
                   key: str = "vec_id") -> DataFrame:
    """Nearest centroid (ties to the lower id) and its distance, for every point.

    The centroid matrix (clusters x dimension, small) is broadcast; each Arrow batch of
    points is scored against it with one NumPy distance computation.
    """
    spark = points.sparkSession
    ship_library(spark)
    ordered = sorted(centroids, key=lambda c: c[0])
    ids = np.array([c[0] for c in ordered], dtype=np.int64)
    mat = np.array([c[1] for c in ordered], dtype=np.float64)
    bc = spark.sparkContext.broadcast((ids, mat))

    def nearest(batches):
        cids, cm = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            d = _distances(_stack(pdf["vec"]), cm)
            j = np.argmin(d, axis=1)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "cluster": cids[j].astype("int32"),
                                "distance": d[np.arange(len(j)), j]})

    return points.select(key, "vec").mapInPandas(
        nearest, f"{key} long, cluster int, distance double")


def label_centroids(points: DataFrame, label_col: str = "label") -> list[tuple[int, list[float]]]:
    """Mean vector per label: one small row per label, collected as the centroid list."""
    data = as_vector(points.where(F.col(label_col).isNotNull()))
    agg = data.groupBy(label_col).agg(Summarizer.mean(F.col("features")).alias("m"))
    return [(int(r[label_col]), [float(v) for v in r["m"]]) for r in agg.collect()]
