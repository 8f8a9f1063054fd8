"""Turns a table of documents into packed training sequences, stage by stage.

``STAGES`` lists each stage with its function of (spark, docs, tables_dir).  ``run`` applies
them in order; each result is written as Parquet to the session's shared folder and read
again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.llm.exact_dedup import drop_exact_copies
from lodgetext.llm.language_id import identify_languages, train_language_model
from lodgetext.llm.near_copies import find_near_copies
from lodgetext.llm.queries import pack_into_sequences
from lodgetext.llm.staging import staged, without
from lodgetext.llm.substring_dedup import remove_repeated_passages
from lodgetext.sources.tables import new_run_dir, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    found = identify_languages(docs, train_language_model(docs), declared_col="lang", host_col="source")
    return without(docs, found.where("NOT accepted").select("id"), "doc_id")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first of the documents with equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each class of near copies."""
    found = find_near_copies(docs)
    return without(docs, found.where("id != class_id").select("id"), "doc_id")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents with nothing left go."""
    changed = staged(remove_repeated_passages(docs).where("n_removed > 0").select(
        F.col("id").alias("doc_id"), F.col("kept").alias("_kept")).distinct())
    cut = docs.join(changed, "doc_id", "left").where("_kept IS NULL OR _kept != ''")
    return cut.withColumns({"text": F.coalesce("_kept", "text"), "n_chars": F.when(
        F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.char_length("_kept"))}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the token pieces of all remaining documents in sequences of 4,096 tokens."""
    return pack_into_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
