"""Table-wide inference with caller-supplied pretrained models.

Models are loaded once per Python worker from a factory (``make_model``) and applied to Arrow
batches through ``predict_batch_udf``, so weights are never shipped per row and batch size
is a parameter.  Descriptions repeat heavily, so texts are de-duplicated before inference
and the results joined back: each distinct text is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType, DoubleType

from lodgetext.functions.text import clean_text
from lodgetext.session import ship_library

# A factory returns a function from a NumPy array of texts to a (batch, dim) float array.
EncoderFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]
# A factory returns a function from a NumPy array of texts to {"label": [...], "score": [...]}.
ClassifierFactory = Callable[[], Callable[[np.ndarray], dict]]


def embed_texts(df: DataFrame, make_encoder: EncoderFactory, dim: int, key: str = "offer_id",
                text_col: str = "nombre", batch_size: int = 64) -> DataFrame:
    """(key, embedding) for every row: the encoder's vector of the cleaned text."""
    ship_library(df.sparkSession)
    rows = df.select(key, clean_text(F.col(text_col)).alias("_text"))
    distinct = rows.select("_text").distinct()
    encode = predict_batch_udf(make_encoder, return_type=ArrayType(FloatType()),
                               batch_size=batch_size, input_tensor_shapes=None)
    vectors = distinct.withColumn("embedding", encode(F.col("_text")))
    return rows.join(vectors, "_text", "left").select(key, "embedding")


def classify_texts(df: DataFrame, make_classifier: ClassifierFactory, key: str = "offer_id",
                   text_col: str = "nombre", batch_size: int = 64) -> DataFrame:
    """(key, label, score) for every row from a text classifier's top prediction."""
    ship_library(df.sparkSession)
    rows = df.select(key, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    distinct = rows.select("_text").distinct()
    schema = StructType([StructField("label", StringType()), StructField("score", DoubleType())])
    classify = predict_batch_udf(make_classifier, return_type=schema, batch_size=batch_size)
    scored = distinct.withColumn("_p", classify(F.col("_text")))
    return rows.join(scored, "_text", "left").select(key, "_p.label", "_p.score")
