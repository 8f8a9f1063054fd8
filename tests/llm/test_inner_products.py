import numpy as np
import pytest

from lodgetext.llm import inner_products
from lodgetext.llm.inner_products import scaled_vectors, top_inner_products

VECTORS = "vec_id long, embedding array<float>, label int, id string"


def brute_force(rows: list, asks, k: int = 10) -> list:
    size = max((len(v) for _, v in rows), default=0)
    padded = [(i, np.array([*v, *[0] * (size - len(v))], object)) for i, v in rows]
    out = []
    for query, own in padded:
        if asks(query):
            scores = sorted((-int((own * v).sum()), i) for i, v in padded if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(table, k: int = 10) -> list:
    rows = scaled_vectors(table)
    return sorted(map(tuple, top_inner_products(rows.where("id % 10 = 0"), rows, k).collect()))


@pytest.mark.parametrize("case", ["flat", "steep", "ties", "short"])
def test_results_equal_all_products(spark, monkeypatch, case):
    monkeypatch.setattr(inner_products, "LEAST_SLAB", 100)
    monkeypatch.setattr(inner_products, "SEEDS", 50)
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(700, 12))
    if case == "steep":     # lengths and directions of very different weight
        vectors *= np.exp(-np.arange(12)) * np.exp(pick.normal(size=(700, 1)))
    if case == "ties":      # a third of all rows are one vector
        vectors = np.round(vectors)
        vectors[::3] = vectors[0]
    if case == "short":
        vectors = vectors[:7]
    table = spark.createDataFrame([(i, v.tolist(), 1, "clash") for i, v in enumerate(vectors.astype(np.float32))], VECTORS)
    rows = [(r["id"], r["vector"]) for r in scaled_vectors(table).collect()]
    assert rows[3][1] == [int(np.floor(1024 * float(np.float32(x)))) for x in vectors[3]]
    assert search(table) == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_vectors(spark):
    odd = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf")]), (5, []),
           (6, [-1.0]), (7, [1.0, 1.0, 9.0]), (8, [3e38]), (10, [0.0, 0.0]), (None, [1.0]), (9, [1.0]), (9, [1.0]),
           (20, [1.0]), (20, [0.5])]
    table = spark.createDataFrame([(*r, 1, "x") for r in odd], VECTORS)
    rows = [(r["id"], r["vector"]) for r in scaled_vectors(table).collect()]
    assert sorted(i for i, _ in rows) == [0, 5, 6, 7, 9, 9, 10, 20, 20]
    found = search(table, k=3)
    assert [r for r in found if r[0] == 0] == [(0, 1, 7, 3 << 20), (0, 2, 9, 1 << 20), (0, 3, 9, 1 << 20)]
    assert [r[1:] for r in found if r[0] == 20] == [(1, 0, 1 << 20), (2, 7, 1 << 20), (3, 9, 1 << 20)]
    assert search(table.limit(0)) == []
    assert top_inner_products(scaled_vectors(table), scaled_vectors(table.limit(0))).count() == 0
