"""Room catalogs, room-type mappings, texts to correct, and the saveable cleaning step."""

from __future__ import annotations

import os
import subprocess
import sys
import unicodedata
from collections import Counter

import pytest
from pyspark.ml import Pipeline

from lodgetext.functions import text as T
from lodgetext.operators import catalog
from lodgetext.operators.text_stage import TextNormalizer
from lodgetext.plans import catalog as C
from lodgetext.plans import catalog_sql as K
from lodgetext.plans import queries as Q

from .oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["supplier_wording_gaps", "price_rule_conflicts", "suggest_cluster_names"])
def test_report_matches_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    assert assert_same(getattr(C, name)(spark, tables), duck(tables), getattr(K, f"{name.upper()}_SQL"))


def test_rate_conflicts(spark):
    texts = {"Refundable / no reembolsable": True, "TARIFA VERANO REEMBOLSABLE, NONREFUNDABLE": True,
             "NON-REFUNDABLE": False, "TARIFA VERANO REEMBOLSABLE": False, "no no refundable refundable": True,
             "not refundable, non refundable": False, None: False, "": False}
    rows = spark.createDataFrame([(k, 1, None, t) for k, t in enumerate(texts)],
                                 "offer_id long, id_agencia int, hotel_code string, nombre string")
    assert {r["nombre"] for r in catalog.rate_conflicts(rows).collect()} == {t for t, found in texts.items() if found}


def test_labelling_batch_is_even_and_stable(spark, data_dir):
    offers, audits = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("room_offers", "audited_offers"))
    batch = [tuple(r) for r in catalog.labelling_batch(offers, audits, 300).collect()]
    assert sorted(batch) == sorted(tuple(r) for r in catalog.labelling_batch(offers.repartition(7), audits, 300).collect())
    assert len({r[0] for r in batch}) == len(batch) == 300
    left = Counter(r["category_id"] for r in catalog.labelling_batch(offers, audits, 10**6).collect())
    drawn = Counter(r[2] for r in batch)
    assert all(drawn[c] >= max(drawn.values()) - 1 for c, n in left.items() if drawn[c] < n)
    seen = {r[0] for r in audits.where("category_real IS NOT NULL").select(T.normalize("nombre")).collect()}
    assert not seen & {r[0] for r in batch}


def test_korean_is_decomposed(spark):
    texts = ["각 room 한국", "가힣", "DOBLE", "𝒳 값", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(T.decompose_hangul(rows.t)).collect()] == [unicodedata.normalize("NFD", t) for t in texts]


LOAD = """
import sys
from pyspark.ml import PipelineModel
from lodgetext.session import build_session
spark = build_session("local[1]")
rows = spark.createDataFrame([("Habitación  doble!",), (None,)], "nombre string")
print([tuple(r) for r in PipelineModel.load(sys.argv[1]).transform(rows).select("norm_text", "text_error").collect()])
"""


def test_cleaning_step_loads_in_another_process(spark, tmp_path):
    empty = spark.createDataFrame([], "nombre string")
    Pipeline(stages=[TextNormalizer()]).fit(empty).write().save(str(tmp_path / "model"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = subprocess.run([sys.executable, "-c", LOAD, str(tmp_path / "model")], capture_output=True, text=True, cwd=root,
                          env={**os.environ, "PYTHONPATH": root}, timeout=300)
    assert said.stdout.strip().endswith("[('HABITACION DOBLE', False), ('', True)]"), said.stderr[-2000:]


def test_saved_classifier_scores_raw_texts(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    found = {r["offer_id"]: r for r in C.score_raw_texts(spark, tables).collect()}
    clean = {r["offer_id"]: r for r in Q.normalize_text(spark, tables).collect()}
    rules = {r["offer_id"]: r["category_id"] for r in Q.rule_classify(spark, tables).collect()}
    assert {i: (r["norm_text"], r["text_error"]) for i, r in found.items()} == {i: (r["norm_text"], r["text_error"]) for i, r in clean.items()}
    assert len({(r["norm_text"], r["category_id"]) for r in found.values()}) == len({r["norm_text"] for r in found.values()})
    right = sum(r["category_id"] == rules[i] for i, r in found.items())
    assert right > 0.8 * len(found) and right >= max(Counter(rules.values()).values())
