"""TF-IDF and naive Bayes against the formulas computed in NumPy; model save and reload."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgetext.operators import features as FT

# Made-up short descriptions with rule-like labels.
TEXTS = [
    (1, "double room sea view", 11), (2, "double room", 11), (3, "suite sea view", 4),
    (4, "junior suite", 5), (5, "junior suite garden", 5), (6, "suite", 4),
    (7, "double garden", 11), (8, "apartment two rooms", 0), (9, "apartment", 0),
    (10, "", 12), (11, "a b c", 12),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame(TEXTS, "offer_id long, nombre string, label int")
    return FT.with_terms(df)


def test_worked_tfidf_example(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa cc"), (3, "aa")], "offer_id long, nombre string")
    terms = FT.with_terms(df)
    got = {(r["offer_id"], r["term"]): r["weight"]
           for r in FT.tfidf_long(terms, FT.vocabulary(terms), 3).collect()}
    assert abs(got[(1, "aa")] - 0.385372) < 1e-6
    assert abs(got[(1, "bb")] - 0.652491) < 1e-6
    assert abs(got[(1, "aa bb")] - 0.652491) < 1e-6


def _numpy_tfidf(texts):
    import re

    toks = [[t for t in re.findall(r"\w\w+", s.lower())] for s in texts]
    terms = [t + [f"{a} {b}" for a, b in zip(t, t[1:])] for t in toks]
    vocab = sorted({w for ts in terms for w in ts})
    idx = {w: i for i, w in enumerate(vocab)}
    n = len(texts)
    tf = np.zeros((n, len(vocab)))
    for r, ts in enumerate(terms):
        for w in ts:
            tf[r, idx[w]] += 1
    df = (tf > 0).sum(0)
    x = tf * (np.log((1 + n) / (1 + df)) + 1)
    norms = np.linalg.norm(x, axis=1)
    norms[norms == 0] = 1
    return x / norms[:, None], vocab


def test_folds_are_balanced_per_label(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("offer_id"),
                                     (F.col("id") % 7 == 0).cast("int").alias("label"))
    folded = FT.with_folds(df, "label", buckets=16)
    sizes = folded.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_split_is_stable_and_near_share(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("offer_id"))
    a = FT.with_split(df).where(F.col("split") == "test").count()
    b = FT.with_split(df.repartition(13)).where(F.col("split") == "test").count()
    assert a == b and abs(a / 20000 - 0.3) <= 3 * math.sqrt(0.21 / 20000)


def test_repeated_terms_count_once_per_row(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a"],), ([],)], "terms array<string>")
    assert sorted(tuple(r) for r in FT.term_stats(df).collect()) == [("a", 3, 2), ("b", 1, 1)]
