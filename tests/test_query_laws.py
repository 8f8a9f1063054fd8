"""Queries whose results are estimates, models or plain counts, against the laws they keep."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from lodgetext.plans import queries as Q


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def offers(spark, tables):
    return spark.read.parquet(os.path.join(tables, "room_offers.parquet"))


def test_clean_text_is_stripped_and_lower(spark, tables, offers):
    found = {r["offer_id"]: r["clean_text"] for r in Q.clean_text(spark, tables).collect()}
    assert found == {r["offer_id"]: (r["nombre"] or "").strip().lower() for r in offers.collect()}


def test_table_profile(spark, tables, offers):
    data = offers.collect()
    found = sorted(tuple(r) for r in Q.table_profile(spark, tables).collect())
    assert found == [(k + 1, name, kind, sum(r[name] is not None for r in data), len(data))
                     for k, (name, kind) in enumerate(offers.dtypes)]


def test_profile_report_holds_the_single_reports(spark, tables, offers):
    found = {(r["section"], r["key"]): r["value"] for r in Q.profile_report(spark, tables).collect()}
    assert found["rows", "count"] == offers.count() == found["length", "count"]
    languages = Q.language_distribution(spark, tables).collect()
    assert {k: v for (s, k), v in found.items() if s == "language"} == {r[0]: r[1] for r in languages}


def test_distinct_texts_are_near_the_exact_count(spark, tables):
    exact = defaultdict(set)
    norms = {r["offer_id"]: r["norm_text"] for r in Q.normalize_text(spark, tables).collect()}
    for r in spark.read.parquet(os.path.join(tables, "room_offers.parquet")).collect():
        exact[r["id_agencia"]].add(norms[r["offer_id"]])
    for r in Q.approx_distinct_texts(spark, tables).collect():
        texts = len(exact[r["id_agencia"]])
        assert abs(r["approx_texts"] - texts) <= (0.05 * texts if texts >= 100 else 0)


def test_length_quantiles_are_near_in_rank(spark, tables, offers):
    lengths = defaultdict(list)
    profiled = {r["offer_id"]: r["desc_length"] for r in Q.profile_offers(spark, tables).collect()}
    for r in offers.collect():
        lengths[r["id_agencia"]].append(profiled[r["offer_id"]])
    for r in Q.approx_length_quantiles(spark, tables).collect():
        own = np.array(lengths[r["id_agencia"]])
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in own and r["rows"] == len(own)
            assert (own < value).sum() <= (share + 0.01) * len(own) and (own <= value).sum() >= (share - 0.01) * len(own)
