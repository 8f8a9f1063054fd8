"""Token counts of whole texts, kept in a table of digests so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.llm.tokenizers_io import TokenizerFile, token_counter
from lodgetext.session import ship_library

CACHE_SCHEMA = "digest string, n_tokens long, tokenizer string"


def _encoder(shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value)
        for batch in batches:
            texts = batch.column("content").to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                pa.array([count(t) for t in texts], pa.int64())], ["digest", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``digest``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Texts are looked up by content digest and tokenizer version in the Parquet table at
    ``cache_path``.  Of the digests that it lacks, one document each is encoded, and the
    counts are appended before the result reads them, so a later run, or one that was
    stopped, encodes only what is still missing.  Null counts as the empty text; repeated
    rows and ids get a row each.  Runs that append at the same time may store a count
    twice, which changes nothing.
    """
    spark = docs.sparkSession
    ship_library(spark)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    def stored() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
                .where(F.col("tokenizer") == tokenizer.version)
                .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))

    content = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("content"))
    keys = staged(content.select("id", F.sha2("content", 256).alias("digest"),
                                 F.octet_length("content").cast("long").alias("n_bytes")))
    missing = (keys.groupBy("digest").agg(F.min("id").alias("pick"))
               .join(stored(), "digest", "left_anti").select("pick").distinct())
    texts = content.join(missing, content["id"].eqNullSafe(missing["pick"]), "left_semi")
    shared = spark.sparkContext.broadcast(tokenizer)
    (texts.select("content").mapInArrow(_encoder(shared), "digest string, n_tokens long")
     .withColumn("tokenizer", F.lit(tokenizer.version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_path))
    # Written out first, so that the join can split the rows of a text with many copies.
    return keys.join(staged(stored()), "digest").select("id", "digest", "n_bytes", "n_tokens")
