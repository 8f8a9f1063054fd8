"""Text features for the classifiers: splits, folds, n-gram terms, vocabulary and TF-IDF.

* Splits and folds are pure functions of the row key and a seed (an MD5 hash), so they are
  stable across runs, partitionings and table growth, and need no global sort.
* Stratified folds rank rows inside (label, hash bucket) cells and add the cell's offset,
  which is computed from the small table of cell counts.  A label holding a third of all rows
  is thereby spread over many tasks instead of one.
* Terms are produced by array functions per row; the vocabulary is a grouped count with
  map-side combine followed by a top-n, so only term counts cross the network.
* TF-IDF vectors for the models are built without any shuffle: a ``CountVectorizerModel``
  from the fixed vocabulary, an element-wise IDF product and an L2 normaliser.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.functions.text import WORD_TOKEN, text_or_empty

VOCAB_SIZE = 5000
TEST_SHARE = 0.3
SEED = 42


def unit_hash(key: Column, seed: int | str) -> Column:
    """A uniform value in [0, 1) from the first 32 bits of md5('<seed>:<key>')."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / F.lit(float(2**32))


def with_split(df: DataFrame, key: str = "offer_id", test_share: float = TEST_SHARE,
               seed: int = SEED) -> DataFrame:
    """Adds split 'test' for a seeded, unstratified share of keys, else 'train'."""
    return df.withColumn(
        "split", F.when(unit_hash(F.col(key), seed) < F.lit(test_share), F.lit("test"))
        .otherwise(F.lit("train")))


def with_folds(df: DataFrame, label: str, key: str = "offer_id", k: int = 5,
               seed: int = SEED, buckets: int = 64) -> DataFrame:
    """Adds ``fold`` in 0..k-1 so that each label's fold sizes differ by at most one.

    A row's rank inside its label is its rank inside its (label, bucket) cell plus the
    number of the label's rows in lower buckets; fold = rank mod k.  Buckets come from a
    second seeded hash, so the cells are balanced and each is ranked in its own task.
    """
    h = unit_hash(F.col(key), f"{seed}-fold")
    x = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") * buckets).cast("int"))
    cells = x.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = cells.select(
        label, "_b",
        (F.sum("_n").over(Window.partitionBy(label).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    rn = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    ranked = x.withColumn("_rn", rn).join(offsets, [label, "_b"], "inner")
    return ranked.withColumn("fold", ((F.col("_off") + F.col("_rn") - 1) % k).cast("int")) \
        .drop("_h", "_b", "_rn", "_off")


def tokens(text: Column) -> Column:
    """Lower-cased runs of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(f"({WORD_TOKEN})"), 1)


def with_terms(df: DataFrame, text_col: str = "nombre", out: str = "terms") -> DataFrame:
    """Adds the unigrams, then the bigrams of consecutive unigrams, as an array column."""
    df = df.withColumn("_tok", tokens(F.col(text_col)))
    tok = F.col("_tok")
    bigrams = F.when(
        F.size(tok) > 1,
        F.zip_with(F.slice(tok, 1, F.size(tok) - 1), F.slice(tok, 2, F.size(tok) - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return df.withColumn(out, F.concat(tok, bigrams)).drop("_tok")


def term_stats(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Per term: total occurrences and number of rows containing it."""
    each = df.select(terms_col, F.posexplode(terms_col).alias("at", "term"))
    first = F.array_position(terms_col, F.col("term")) == F.col("at") + 1
    return each.select("term", first.cast("long").alias("first")).groupBy("term").agg(
        F.count(F.lit(1)).alias("count"), F.sum("first").alias("docs"))


def vocabulary(df: DataFrame, terms_col: str = "terms", size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent terms (ties by term), with count, docs and 1-based rank."""
    top = term_stats(df, terms_col).orderBy(F.desc("count"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("count"), F.asc("term"))
    # The window runs over at most ``size`` rows, after the top-n.
    return top.select("term", F.col("count").cast("bigint"), F.col("docs").cast("bigint"),
                      F.row_number().over(w).cast("int").alias("rank"))


def smooth_idf(n_rows: int, docs: int) -> float:
    return math.log((1 + n_rows) / (1 + docs)) + 1.0


class TfidfFeatures:
    """A fitted vocabulary with smoothed IDF weights; transforms terms into unit vectors.

    The vocabulary is bounded (``size`` terms), so it is collected to the driver and shipped
    to executors inside the vectoriser; vectorising a row is then a narrow map.  With
    ``unit=False`` the vectors keep their length.
    """

    def __init__(self, terms: list[str], idf: list[float], unit: bool = True):
        self.terms = terms
        self.idf = idf
        self.unit = unit

    @staticmethod
    def fit(df: DataFrame, terms_col: str = "terms", size: int = VOCAB_SIZE) -> "TfidfFeatures":
        stats = df.select(F.count(F.lit(1)).alias("n")).first()
        n_rows = int(stats["n"])
        vocab = vocabulary(df, terms_col, size).orderBy("rank").collect()
        terms = [r["term"] for r in vocab]
        idf = [smooth_idf(n_rows, int(r["docs"])) for r in vocab]
        return TfidfFeatures(terms, idf)

    def transform(self, df: DataFrame, terms_col: str = "terms",
                  out: str = "features") -> DataFrame:
        if not self.terms:
            return df.withColumn(out, F.lit(None))
        cv = CountVectorizerModel.from_vocabulary(self.terms, inputCol=terms_col,
                                                  outputCol="_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf",
                                   outputCol="_tfidf")
        if not self.unit:
            return scale.transform(cv.transform(df)).drop("_tf").withColumnRenamed("_tfidf", out)
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
        return norm.transform(scale.transform(cv.transform(df))).drop("_tf", "_tfidf")

    def to_json(self) -> dict:
        return {"terms": self.terms, "idf": self.idf, "unit": self.unit}

    @staticmethod
    def from_json(data: dict) -> "TfidfFeatures":
        return TfidfFeatures(list(data["terms"]), [float(v) for v in data["idf"]],
                             data.get("unit", True))


def tfidf_long(df: DataFrame, vocab: DataFrame, n_rows: int, key: str = "offer_id",
               terms_col: str = "terms") -> DataFrame:
    """(key, term, weight) for every vocabulary term of every row, rows at unit length.

    Each row is weighted by itself: nothing but the vocabulary's counts crosses the network.
    """
    found = vocab.orderBy("rank").collect()  # at most VOCAB_SIZE terms
    tfidf = TfidfFeatures([r["term"] for r in found], [smooth_idf(n_rows, r["docs"]) for r in found])
    if not found:
        return df.select(key, F.lit("").alias("term"), F.lit(0.0).alias("weight")).where("false")
    rows = tfidf.transform(df, terms_col, "_v").select(key, F.unwrap_udt("_v").alias("_v"))
    terms = F.split(F.lit("\n".join(tfidf.terms)), "\n")  # terms hold no line breaks
    return rows.select(key, F.inline(F.arrays_zip("_v.indices", "_v.values")).alias("_i", "weight")).select(
        key, F.element_at(terms, F.col("_i") + 1).alias("term"), "weight")
