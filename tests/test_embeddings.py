"""Clustering operators against brute-force NumPy versions on small made-up point sets."""

from __future__ import annotations

import math
import os
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.operators import embeddings as E


def _points(spark, vecs, labels=None):
    rows = [(i, [float(x) for x in v], None if labels is None else int(labels[i]))
            for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "vec_id long, vec array<double>, label int")


def brute_silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_worked_example(spark):
    pts = _points(spark, [[0.0], [1.0], [4.0], [6.0]], [0, 0, 1, 1])
    n, k, s = E.silhouettes(pts, ["label"])[0]
    assert (n, k) == (4, 2) and abs(s - 0.653734) < 1e-6


def test_silhouette_matches_brute_force_on_table(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    t = pq.read_table(os.path.join(tables, "embeddings.parquet")).to_pylist()
    rows = [r for r in t if r["label"] is not None and r["embedding"] is not None]
    x = np.array([r["embedding"] for r in rows], dtype=np.float64)
    lab = np.array([r["label"] for r in rows])
    pts = E.valid_vectors(spark.read.parquet(os.path.join(tables, "embeddings.parquet")))
    n, k, s = E.silhouettes(pts.where(F.col("label").isNotNull()), ["label"], block_size=128)[0]
    assert n == len(rows) and abs(s - brute_silhouette(x, lab)) < 1e-9
    _, _, sampled, s2 = E.silhouette_sampled(pts.where(F.col("label").isNotNull()), "label",
                                             sample_size=200)
    assert sampled == 200 and abs(s2 - s) < 0.05


def test_dbscan_worked_example(spark):
    pts = _points(spark, [[0.0], [1.0], [2.0], [10.0], [11.0], [12.0], [50.0]])
    got = {r["vec_id"]: r["cluster"] for r in E.dbscan(pts, 1.0, 3).collect()}
    assert [got[i] for i in range(7)] == [0, 0, 0, 1, 1, 1, -1]


def test_dbscan_border_joins_lowest_cluster(spark):
    # Made-up line: two dense groups and one non-core point (1.9) touching both.
    xs = [0.0, 0.3, 0.6, 0.9, 1.9, 2.9, 3.2, 3.5, 3.8]
    pts = _points(spark, [[v] for v in xs])
    got = {r["vec_id"]: r["cluster"] for r in E.dbscan(pts, 1.0, 4).collect()}
    assert [got[i] for i in range(len(xs))] == [0, 0, 0, 0, 0, 1, 1, 1, 1]


def test_kmeans_is_a_lloyd_fixed_point(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 0.3, size=(40, 2)) for c in (0, 4, 8)])
    pts = _points(spark, x)
    model = E.fit_kmeans(pts.select("vec_id", "vec"), 3)
    got = E.kmeans_assign(model, pts.select("vec_id", "vec")).orderBy("vec_id").collect()
    lab = np.array([r["cluster"] for r in got])
    assert set(lab) == {0, 1, 2}
    means = np.array([x[lab == c].mean(0) for c in range(3)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) * (1 + 1e-9) + 1e-12)


def test_assign_nearest_and_pca(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 5))
    lab = np.arange(60) % 3
    pts = _points(spark, x, lab)
    cents = E.label_centroids(pts)
    got = E.assign_nearest(pts, cents).orderBy("vec_id").collect()
    cm = np.array([c for _, c in sorted(cents)])
    d = np.sqrt(((x[:, None, :] - cm[None]) ** 2).sum(-1))
    assert [r["cluster"] for r in got] == list(np.argmin(d, 1))
    proj = E.pca_2d(pts).orderBy("vec_id").collect()
    xy = np.array([[r["x"], r["y"]] for r in proj])
    assert abs(xy[:, 0].mean()) < 1e-9 and abs(xy[:, 1].mean()) < 1e-9
    assert xy[:, 0].var() >= xy[:, 1].var()
    assert abs(np.corrcoef(xy[:, 0], xy[:, 1])[0, 1]) < 1e-6
    c = x - x.mean(0)
    _, _, vt = np.linalg.svd(c, full_matrices=False)
    ref = c @ vt[:2].T
    assert np.allclose(np.abs(ref), np.abs(xy), atol=1e-6)
    assert math.isfinite(float(xy.sum()))


def test_connected_components_on_a_long_chain(spark):
    # A made-up path 0-1-2-...-199 plus a separate pair 500-501.
    edges = [(i, i + 1) for i in range(199)] + [(500, 501)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["v"]: r["label"] for r in E.connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(200)) and got[500] == got[501] == 500


def test_approximate_dbscan_compares_few_pairs_and_agrees(spark):
    """Made-up clusters of directions, well apart from each other."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16))
    x = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 15, axis=0)
    pts = _points(spark, x + rng.normal(scale=0.02, size=x.shape)).select("vec_id", "vec")
    assert E.lsh_candidates(pts, 0.25).count() < 0.2 * 300 * 299 / 2
    exact = {r["vec_id"]: r["cluster"] for r in E.dbscan(pts, 0.25, 5).collect()}
    found = {r["vec_id"]: r["cluster"] for r in
             E.dbscan(pts, 0.25, 5, neighbours=E.lsh_neighbours(pts, 0.25)).collect()}
    assert len(set(exact.values())) > 10
    assert np.mean([found[k] == exact[k] for k in exact]) > 0.95


def test_approximate_neighbours_near_the_limit_are_found(spark):
    """Made-up pairs of points exactly at the limit, far from all others."""
    rng = np.random.default_rng(5)
    first, step = rng.normal(scale=50, size=(1500, 24)), rng.normal(size=(1500, 24))
    second = first + 0.999999 * step / np.linalg.norm(step, axis=1, keepdims=True)
    pts = _points(spark, np.concatenate([first, second])).select("vec_id", "vec")
    exact = {tuple(r) for r in E.exact_neighbours(pts, 1.0).collect()}
    rows = [tuple(r) for r in E.lsh_neighbours(pts, 1.0).collect()]
    assert len(exact) == 6000 and len(rows) == len(set(rows)) and set(rows) <= exact
    linked = [(a, b) for a, b in exact if a != b]
    assert len(set(linked) & set(rows)) >= 0.9 * len(linked)


def test_large_buckets_are_compared_in_blocks(spark):
    x = np.random.default_rng(6).normal(scale=0.1, size=(200, 8))
    pts = _points(spark, x).select("vec_id", "vec")
    whole = sorted(tuple(r) for r in E.lsh_neighbours(pts, 0.4).collect())
    assert sorted(tuple(r) for r in E.lsh_neighbours(pts, 0.4, block_size=30).collect()) == whole


def test_clusters_are_numbered_in_several_tasks(spark):
    components = spark.range(0, 3000, 3).select(F.col("id").alias("v"), (F.col("id") * 2).alias("label"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbers = E.cluster_numbers(components).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["label"]: r["cluster"] for r in numbers} == {6 * k: k for k in range(1000)}
    assert len({r["part"] for r in numbers}) > 1


def test_points_are_sent_to_few_blocks(spark):
    """Every point is sent once per block, so a million points must not make hundreds of them."""
    assert E._with_blocks(spark.range(1).withColumnRenamed("id", "vec_id"), 1_000_000, E.BLOCK_SIZE, "vec_id")[1] <= 50


def test_over_a_million_points_make_few_blocks(spark):
    points = spark.range(1).withColumnRenamed("id", "vec_id")
    assert E._with_blocks(points, 1_200_000, E.BLOCK_SIZE, "vec_id")[1] <= 16


def test_a_core_point_has_one_link_per_group(monkeypatch):
    """However many tiles a group has, or the links that clusters are made from would grow with the square of the points."""
    monkeypatch.setattr(E, "TILE", 7)
    x = np.concatenate([np.arange(60) * 0.5, [100.0, 100.4]])   # a chain, and a pair apart that is not core
    pdf = pd.DataFrame({"vec_id": range(62), "vec": [np.array([v]) for v in x], "core": x < 100,
                        "_block": np.arange(62) % 2, "_bl": 0, "_br": 1})
    links = E._core_links(E._near(0.6), "vec_id")(pdf)
    assert links["core"].all() and len(links) == 59 and set(links["dst"]) == {0}


def test_approximate_dbscan_needs_no_stored_pairs(spark):
    """The clusters are those of the neighbour pairs, though only a few links per point are stored."""
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(c, 0.25, size=(n, 4)) for c, n in ((0, 150), (3, 90), (6, 20))])
    pts = _points(spark, np.concatenate([x, rng.uniform(-3, 9, size=(60, 4))])).select("vec_id", "vec")
    pairs = E.lsh_neighbours(pts, 0.5)
    core, links = E.lsh_core_links(pts, 0.5, 5, block_size=40)
    assert links.count() < pairs.count() / 2
    assert {r["c"] for r in core.collect()} == {r["src"] for r in pairs.groupBy("src").count().where("count >= 5").collect()}
    expected = {tuple(r) for r in E.dbscan(pts, 0.5, 5, neighbours=pairs).collect()}
    assert len({c for _, c in expected}) > 3
    assert {tuple(r) for r in E.dbscan(pts, 0.5, 5, approximate=True).collect()} == expected


def test_tiles_cover_every_pair_once(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(50, 3))
    monkeypatch.setattr(E, "TILE", 7)
    left, right = (pd.DataFrame({"vec": list(part)}) for part in (x[:30], x[30:]))
    seen = np.zeros((30, 20))
    for i, j, distances in E._tiles(left, right):
        seen[i, j] += distances
    assert np.allclose(seen, np.linalg.norm(x[:30, None] - x[None, 30:], axis=2))


def test_large_forests_are_fitted_in_parts(spark):
    x = np.random.default_rng(2).normal(size=(200, 2))
    pts = _points(spark, x.tolist(), (x[:, 0] > 0).astype(int).tolist())
    forests = list(E.fit_cluster_forests(pts, "label", [0, 1], trees=10, tree_rows=800))
    assert [m.getNumTrees for m in forests] == [4, 4, 2]
    votes = reduce(DataFrame.unionByName, (E.forest_votes(m, pts) for m in forests))
    found = E.voted_clusters(votes, [0, 1]).join(pts, "vec_id")
    assert found.where("predicted = label").count() > 190
