"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables (``room_offers``,
``agencies``, ``audited_offers``, ``offer_feed``, ``class_scores``, ``cluster_assignments``,
``cluster_names`` and ``embeddings`` as Parquet) and returns a DataFrame.  Jobs that also
write outputs do so into a fresh run folder under the session's shared work folder and return
their main table read back from storage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.operators import (clusters, embeddings, features, labelling, profiling,
                                 suppliers)
from lodgetext.plans import jobs
from lodgetext.sources.tables import new_run_dir, read_table, table_path
from lodgetext.taxonomy import LEGACY_ROOMS


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "room_offers")


# --- Rule labelling -------------------------------------------------------------------------


def category_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per rule category and the share of them at a non-refundable rate."""
    return suppliers.category_rate_summary(_offers(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.normalized(_offers(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.cleaned(_offers(spark, tables_dir))


def strip_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.stripped(_offers(spark, tables_dir))


def rule_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.rule_labels(_offers(spark, tables_dir))


def rule_classify_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.weighted_labels(_offers(spark, tables_dir))


def rule_classify_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.rule_labels(_offers(spark, tables_dir), taxonomy=LEGACY_ROOMS)


def rule_set_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.rule_set_agreement(_offers(spark, tables_dir))


def ambiguous_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.ambiguous_rows(_offers(spark, tables_dir))


def unmatched_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.unmatched_rows(_offers(spark, tables_dir))


def label_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training table, written by the label job and read back."""
    return jobs.label_offers_job(spark, tables_dir).main


def text_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.text_frequency(_offers(spark, tables_dir))


def agency_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.agency_category_mix(_offers(spark, tables_dir))


# --- Profiling ------------------------------------------------------------------------------


def profile_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.profile_offers_job(spark, tables_dir).main


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_profile(_offers(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(_offers(spark, tables_dir))


def language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.language_distribution(_offers(spark, tables_dir))


def keyword_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.keyword_distribution(_offers(spark, tables_dir))


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.length_stats(_offers(spark, tables_dir))


def flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.flag_rates(_offers(spark, tables_dir))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_report(_offers(spark, tables_dir))


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_texts(_offers(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_length_quantiles(_offers(spark, tables_dir))


# --- Suppliers ------------------------------------------------------------------------------


def agency_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.agency_offer_counts(_offers(spark, tables_dir),
                                         read_table(spark, tables_dir, "agencies"))


def clean_supplier_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_supplier_offers_job(spark, tables_dir).main


def dedupe_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.dedupe_offers_job(spark, tables_dir).main


# --- Audits against reviewers ---------------------------------------------------------------


def _audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audited_offers")


def audit_offers_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.audit_offers_rules_job(spark, tables_dir).main


def audit_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wrong rows that the rule audit writes."""
    return spark.read.parquet(jobs.audit_offers_rules_job(spark, tables_dir).outputs["wrong"])


# --- Stored model scores --------------------------------------------------------------------


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_scores")


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.review_queue_job(spark, tables_dir).main


# --- Stored cluster runs --------------------------------------------------------------------


def _assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_assignments")


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_summary(_assignments(spark, tables_dir))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_sizes(_assignments(spark, tables_dir))


def attach_clusters(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    return jobs.attach_clusters_job(spark, tables_dir, run_id=run_id).main


def inspect_clusters(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return jobs.inspect_clusters_job(spark, tables_dir, n=n).main


def build_cluster_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.cluster_training_set_job(spark, tables_dir).main


# --- Text features --------------------------------------------------------------------------


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_split(_offers(spark, tables_dir).select("offer_id"))


def ngram_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_terms(_offers(spark, tables_dir).select("offer_id", "nombre")) \
        .select("offer_id", "terms")


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = features.with_terms(_offers(spark, tables_dir).select("nombre"))
    return features.vocabulary(terms)


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = features.with_terms(_offers(spark, tables_dir).select("offer_id", "nombre"))
    n_rows = _offers(spark, tables_dir).count()
    return features.tfidf_long(terms, features.vocabulary(terms), n_rows)


# --- Classifiers ----------------------------------------------------------------------------


def train_room_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.train_room_classifier_job(spark, tables_dir).main


def score_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.score_offers_job(spark, tables_dir).main


def audit_offers_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.audit_offers_model_job(spark, tables_dir).main


# --- Text vectors and clustering ------------------------------------------------------------


# --- Change feed (Structured Streaming) -------------------------------------------------------
