"""Jobs and reports on what hotels and suppliers offer, by name; see ``plans.queries`` for the tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.operators import catalog, labelling
from lodgetext.operators.text_stage import raw_text_classifier
from lodgetext.plans import reviews
from lodgetext.sources.sinks import write_and_reload, write_table
from lodgetext.sources.tables import new_run_dir, read_table


def hotel_room_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room categories on sale at every hotel, with their offers and suppliers."""
    rows = catalog.hotel_room_catalog(read_table(spark, tables_dir, "room_offers"), read_table(spark, tables_dir, "agencies"),
                                      reviews.apply_reviews(spark, tables_dir))
    return write_and_reload(spark, rows, f"{new_run_dir(spark, 'hotel_room_catalog')}/catalog")


def map_room_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One category per supplier room type; also writes the types whose offers disagree."""
    run = new_run_dir(spark, "map_room_types")
    votes = write_and_reload(spark, catalog.room_type_votes(
        read_table(spark, tables_dir, "room_offers"), reviews.apply_reviews(spark, tables_dir)), f"{run}/votes")
    mapping = write_and_reload(spark, catalog.map_room_types(votes), f"{run}/mapping")
    disputed = mapping.where("agreeing < offers").select("id_agencia", "id")
    write_table(votes.join(disputed, ["id_agencia", "id"], "left_semi"), f"{run}/disputed")
    return mapping


def supplier_wording_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each supplier's unmatched texts, to find keywords that the rules lack."""
    return catalog.wording_gaps(read_table(spark, tables_dir, "room_offers"))


def price_rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that name a refundable and a non-refundable rate; written in one folder per supplier."""
    path = f"{new_run_dir(spark, 'price_rule_conflicts')}/conflicts"
    both = read_table(spark, tables_dir, "room_offers").unionByName(read_table(spark, tables_dir, "rate_offers"))
    found = catalog.rate_conflicts(both)
    found.write.partitionBy("id_agencia").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


def suggest_cluster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored cluster, the category its texts' keywords suggest and the reviewers' name."""
    return catalog.suggested_names(*(read_table(spark, tables_dir, t)
                                     for t in ("cluster_assignments", "room_offers", "cluster_names")))


def labelling_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5,000 unreviewed texts for a first manual classification, written for the reviewers."""
    batch = catalog.labelling_batch(read_table(spark, tables_dir, "room_offers"), read_table(spark, tables_dir, "audited_offers"))
    return write_and_reload(spark, batch, f"{new_run_dir(spark, 'labelling_batch')}/batch", 1)


def score_raw_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains a classifier that cleans raw texts itself, saves it and scores all offers with the saved one.

    Also writes the offers whose text could not be cleaned, with the reason.
    """
    run = new_run_dir(spark, "score_raw_texts")
    offers = read_table(spark, tables_dir, "room_offers").select("offer_id", "nombre")
    labelled = labelling.with_rule_label(offers, id_col="label", name_col=None).withColumn("label", F.col("label").cast("double"))
    raw_text_classifier().fit(labelled).write().save(f"{run}/model")
    category = F.col("prediction").cast("int")
    scored = PipelineModel.load(f"{run}/model").transform(offers).select(
        "offer_id", "norm_text", "text_error", category.alias("category_id"), R.category_name(category).alias("category"))
    main = write_and_reload(spark, scored, f"{run}/scored")
    write_table(main.where("text_error").select("offer_id", F.lit("text is missing").alias("error")), f"{run}/errors")
    return main
