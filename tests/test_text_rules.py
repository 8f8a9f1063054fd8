"""Worked examples for normalisation, ignore-term deletion, the three rule sets and flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.functions import text as T
from lodgetext.operators import labelling, profiling
from lodgetext.taxonomy import LEGACY_ROOMS

# (raw text, normalised, standard rule id, weighted rule id)
RULE_CASES = [
    ("2 ADULTS+1CHILD", "2 ADULTS 1CHILD", 12, 12),
    ("TRIPLE CON BALCÓN", "TRIPLE CON BALCON", 10, 10),
    ("TRIPLE DELUXE", "TRIPLE DELUXE", 7, 7),
    ("JUNIORSUITE   PROMOTION", "JUNIORSUITE PROMOTION", 4, 5),
    ("JUNIOR SUITE   PROMOTION", "JUNIOR SUITE PROMOTION", 5, 5),
    ("KRAZY SUPER SAVER   KINGSIZE BED", "KRAZY SUPER SAVER KINGSIZE BED", 8, 8),
    ("MELIA ROOM, HABITACIÓN CLÁSICA", "MELIA ROOM HABITACION CLASICA", 12, 12),
    ("PREMIUM QUADRUPLE ROOM", "PREMIUM QUADRUPLE ROOM", 9, 9),
    ("PREMIUM SUITE", "PREMIUM SUITE", 4, 4),
    ("QRADRUPLE", "QRADRUPLE", 12, 12),
    ("STD 2 QUEEN BEDS", "STD 2 QUEEN BEDS", 2, 2),
    ("DELUXE KING ROOM", "DELUXE KING ROOM", 7, 7),
    ("APARTAMENTO DE 2 DORMITORIOS", "APARTAMENTO DE 2 DORMITORIOS", 0, 0),
    ("STANDARD TWIN ROOM", "STANDARD TWIN ROOM", 12, 12),
    ("JUNIOR SUITE CON VISTAS AL MAR", "JUNIOR SUITE CON VISTAS AL MAR", 5, 5),
    ("HABITACIÓN FAMILIAR PARA 4 PERSONAS", "HABITACION FAMILIAR PARA 4 PERSONAS", 1, 1),
    ("Jr. Suite", "JR SUITE", 4, 5),
    ("SUBEDITE", "SUBEDITE", 4, 12),
    # Made-up odd inputs: sharp s, a decomposed accent, tabs, null and punctuation only.
    ("straße\tdoble", "STRASSE DOBLE", 11, 11),
    ("CLÁSICO", "CLA SICO", 12, 12),
    (None, "", 12, 12),
    ("¡¿...!!", "", 12, 12),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(RULE_CASES)],
                                 "offer_id long, nombre string")


def test_normalize_and_rules(cases):
    df = labelling.with_weighted_label(
        labelling.with_rule_label(cases.withColumn("n", T.normalize(F.col("nombre")))),
        id_col="w", name_col=None)
    got = {r["offer_id"]: (r["n"], r["category_id"], r["w"]) for r in df.collect()}
    for i, (_, norm, rule, weighted) in enumerate(RULE_CASES):
        assert got[i] == (norm, rule, weighted), RULE_CASES[i]


def test_strip_terms_is_sequential(spark):
    df = spark.createDataFrame([("CHILDREN EXTRA BED",), ("SUBEDITE",)], "t string")
    got = [r[0] for r in df.select(T.strip_terms(T.normalize(F.col("t")))).collect()]
    assert got == ["REN  ", "SUITE"]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, *_ in RULE_CASES], "t string")
    once = df.select(T.normalize(F.col("t")).alias("a"))
    twice = once.select("a", T.normalize(F.col("a")).alias("b"))
    assert all(r["a"] == r["b"] for r in twice.collect())


def test_legacy_rules(spark):
    df = spark.createDataFrame(
        [("MASTER",), ("LUXURY ROOM 1 KING BED",), ("PREMIUM STUDIO",)], "nombre string")
    got = [r[0] for r in df.select(
        R.category_name(R.rule_category(F.col("nombre"), LEGACY_ROOMS), LEGACY_ROOMS)).collect()]
    assert got == ["SUITE", "STANDARD ROOM", "PREMIUM ROOM"]


def test_profile_flags(spark):
    rows = [("KING",), ("PRIVILEGE ROOM + EARLY BOOKING DISCOUNT",), ("PREMIUM    NO REEMBOLSABLE",),
            ("PREMIUM NON REFUNDABLE",), ("PREMIER JUNIOR SUITE",)]
    df = profiling.profiled_rows(spark.createDataFrame(rows, "nombre string"))
    got = [(r["desc_length"], r["has_bed_info"], r["has_rate_info"], r["language"],
            r["keywords"]) for r in df.collect()]
    assert got == [
        (4, False, False, "English", ["UNKNOWN"]),
        (39, True, False, "English", ["UNKNOWN"]),
        (26, False, True, "Spanish", ["PREMIUM"]),
        (22, False, False, "English", ["PREMIUM"]),
        (20, False, False, "English", ["JUNIOR SUITE", "SUITE"]),
    ]


def test_labelled_features(spark):
    df = spark.createDataFrame([(1, 7, "KING"), (2, 8, "PREMIUM    NO REEMBOLSABLE"),
                                (3, 9, None)], "offer_id long, id long, nombre string")
    rows = {r["offer_id"]: r for r in labelling.labeled_dataset(df).collect()}
    assert (rows[1]["text_length"], rows[1]["word_count"], rows[1]["has_bed_info"]) == (4, 1, 1)
    assert (rows[2]["has_rate_info"], rows[2]["word_count"], rows[2]["has_premium_room"]) == (1, 3, 1)
    assert (rows[3]["text_length"], rows[3]["word_count"], rows[3]["category_id"]) == (0, 0, 12)


def test_rule_plan_has_no_python_and_no_exchange(spark, cases):
    plan = labelling.rule_labels(cases)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_row_id_is_dense_and_stable(spark):
    from lodgetext.sources.tables import with_row_id

    df = spark.range(0, 1000, numPartitions=7).selectExpr("id * 3 AS v")
    out = with_row_id(df)
    ids = sorted(r["row_id"] for r in out.collect())
    assert ids == list(range(1000))
    again = {r["v"]: r["row_id"] for r in out.collect()}
    assert again == {r["v"]: r["row_id"] for r in out.collect()}


def test_summary_plan_reads_one_column_and_shuffles_once(spark, data_dir):
    import os

    from lodgetext.plans import queries as Q

    df = Q.category_rate_summary(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<nombre:string>" in plan
    assert "Python" not in plan
    # One shuffle, on the category.
    assert plan.count("Exchange hashpartitioning") == 1
