"""A naive Bayes text classifier kept as a table of counts, so that it can go on learning.

The table has one row per term and category.  New texts add to it without a look at earlier
ones, and the classifier for scoring is derived from it: the most frequent terms so far, each
with its log-probability per category.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.operators.features import VOCAB_SIZE, TfidfFeatures, with_terms
from lodgetext.operators.models import FittedModel
from lodgetext.sources.model_store import RoomClassifier

TEXTS = ""          # stands for a term that every text has once; real terms are never empty
SMOOTHING = 0.1


def term_counts(rows: DataFrame, text_col: str = "norm_text", label: str = "label") -> DataFrame:
    """Occurrences of every word and word pair per category, and the category's number of texts."""
    terms = with_terms(rows.select(text_col, label), text_col).select(
        F.explode(F.concat("terms", F.array(F.lit(TEXTS)))).alias("term"), F.col(label).alias("label"))
    return terms.groupBy("term", "label").agg(F.count(F.lit(1)).alias("n"))


def add_counts(known: DataFrame, new: DataFrame) -> DataFrame:
    return known.unionByName(new).groupBy("term", "label").agg(F.sum("n").alias("n"))


def classifier_of(counts: DataFrame, size: int = VOCAB_SIZE, smoothing: float = SMOOTHING) -> RoomClassifier:
    """The classifier that a table of counts stands for; it cleans texts itself.

    Only the ``size`` most frequent terms are collected, ties by term.
    """
    texts = {r["label"]: r["n"] for r in counts.where(F.col("term") == TEXTS).collect()}  # one row per category
    classes = sorted(texts)
    per_class = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in classes]
    top = (counts.where(F.col("term") != TEXTS).groupBy("term").agg(F.sum("n").alias("total"), *per_class)
           .orderBy(F.desc("total"), "term").limit(size).collect())
    # Without any term, one that no text has keeps the vocabulary from being empty.
    terms = [r["term"] for r in top] or [TEXTS]
    found = np.array([r[2:] for r in top] or [[0] * len(classes)], dtype=np.float64) + smoothing
    model = FittedModel("counted_bayes", classes, weights=np.log(found / found.sum(axis=0)).T,
                        intercepts=np.log(np.array([texts[k] for k in classes]) / sum(texts.values())))
    return RoomClassifier(TfidfFeatures(terms, [1.0] * len(terms), unit=False), model, cleans=True)
