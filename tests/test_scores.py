"""Confidence conversions of stored scores against a plain-Python computation."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from lodgetext.taxonomy import ROOMS


def _arg_top(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    top = max(vals)
    return values.index(top), top


def _name(i):
    return ROOMS.categories[i] if i is not None and 0 <= i < 14 else None


def _expected(rows, prefer):
    out = []
    for r in rows:
        p, m = r["probability"], r["margins"]
        has_p, has_m = bool(p), bool(m)
        order = [("probability", has_p), ("margin", has_m)]
        if prefer == "margin":
            order.reverse()
        src = next((s for s, ok in order if ok), "none")
        if src == "probability":
            i, top = _arg_top(p)
            conf = 0.5 if top is None else round(top, 4)
        elif src == "margin":
            i, top = _arg_top(m)
            conf = 0.5 if top is None else round(1.0 / (1.0 + math.exp(-top)), 4)
        else:
            i, conf = None, 0.5
        out.append((r["offer_id"], r["model"], src, i, _name(i), conf))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(tables):
    return pq.read_table(os.path.join(tables, "class_scores.parquet")).to_pylist()


def test_round_half_even_on_exact_value(spark):
    from pyspark.sql import functions as F

    from lodgetext.functions.scores import round4

    vals = [0.59995, 0.03125, 0.12345, 0.6, 1.0, 0.00004, 0.99996, 0.5999]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round4(F.col("x"))).collect()]
    assert got == [round(v, 4) for v in vals]
