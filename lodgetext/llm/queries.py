"""One function per corpus job: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.llm.exact_dedup import find_exact_copies
from lodgetext.llm.filter_audit import audit_filters
from lodgetext.llm.fingerprints import fingerprint_edits
from lodgetext.llm.inner_products import scaled_vectors, top_inner_products
from lodgetext.llm.language_id import identify_languages, page_evidence, train_language_model
from lodgetext.llm.license_scan import scan_licenses
from lodgetext.llm.near_copies import find_near_copies
from lodgetext.llm.packing import pack_pieces, token_pieces
from lodgetext.llm.piece_bpe import decode_documents, encode_documents
from lodgetext.llm.sharding import shuffle_into_shards
from lodgetext.llm.substring_dedup import remove_repeated_passages
from lodgetext.llm.token_counts import count_tokens
from lodgetext.llm.tokenizers_io import read_tokenizer
from lodgetext.sources.tables import ensure_checkpoint_dir, new_run_dir, table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places every document in one of 40 shards of nearly equal row counts."""
    ensure_checkpoint_dir(spark)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    keys = _documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    # Written once, so that sampling and sorting read the keys and not the texts again.
    placed = shuffle_into_shards(keys.checkpoint(), 40, "doc_id", "text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks exact copies among all documents; the largest id of each group stays."""
    found = find_exact_copies(_documents(spark, tables_dir), keep="largest")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 4,096 tokens."""
    return pack_into_sequences(_documents(spark, tables_dir), remembered=1_200_000)


def pack_into_sequences(docs: DataFrame, capacity: int = 4096, remembered: int = 300_000) -> DataFrame:
    """Places of all token pieces of ``docs`` in sequences of ``capacity`` tokens."""
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, read_tokenizer("word_bpe_49k.json"), capacity, end_id=1,
                          remembered=remembered).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Written once: numbering reads the pieces several times, and encoding is the costly part.
    return pack_pieces(pieces.checkpoint(), capacity, "doc_id", "piece")


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents with the 32k piece model, decodes them again and digests both."""
    model = read_tokenizer("piece_bpe_32k.model")
    rows = decode_documents(encode_documents(_documents(spark, tables_dir), model), model)
    return rows.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with those over 512 tokens marked.

    Starts with an empty table of known counts; a lasting one is ``count_tokens``'s parameter.
    """
    counts = count_tokens(_documents(spark, tables_dir), read_tokenizer("byte_bpe_50k.json"),
                          new_run_dir(spark, "token_counts"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > 512).alias("over_limit"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents, with the places of the base phrases."""
    found = scan_licenses(_documents(spark, tables_dir))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        joined("base.label").alias("base_labels"),
        joined(F.concat("base.label", "found.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("base.score", "found.score")), F.lit(0.0)).alias("score"), "found")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes passages of 50 words or more that a document with a smaller id already has."""
    kept = remove_repeated_passages(_documents(spark, tables_dir), length=50)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies among all documents: five-word shingles, similarity 0.8 or more."""
    found = find_near_copies(_documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), "copy_of", "class_id", "links")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of half-edited versions of them."""
    found = fingerprint_edits(_documents(spark, tables_dir))
    # The hashes in text order; the operator's own columns also hold the positions.
    text = lambda column: F.array_join(F.transform(column, lambda x: F.hex(F.shiftright(x, 31))), " ")
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        text("fingerprint").alias("fingerprint"), text("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited", "near_next")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, from their text, declared language and source."""
    docs = _documents(spark, tables_dir)
    found = identify_languages(docs, train_language_model(docs), declared_col="lang", host_col="source")
    return found.withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all web pages, from their text, markup, address suffix and host."""
    pages = page_evidence(spark.read.parquet(table_path(tables_dir, "pages")))
    model = train_language_model(_documents(spark, tables_dir))
    found = identify_languages(pages, model, "page_id", "text", "declared", "host", "site", "suffix")
    return found.withColumnRenamed("id", "page_id")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from all documents, per language, order and step."""
    return audit_filters(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product."""
    vectors = scaled_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), scale=1024)
    found = top_inner_products(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.withColumnRenamed("id", "vec_id")
