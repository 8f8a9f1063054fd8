"""What suppliers and hotels offer: room catalogs, room-type mappings, and texts to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.functions import text as T
from lodgetext.operators.clusters import NOISE, distinct_assignments
from lodgetext.operators.labelling import fence, unmatched_rows, with_rule_label
from lodgetext.operators.suppliers import dedupe_offers, drop_excluded_suppliers, text_frequency

_RATE = "(REFUNDABLE|REEMBOLSABLE)"
_NEGATED = f" (NO|NON|NOT) {_RATE}(?= )"


def hotel_room_catalog(offers: DataFrame, agencies: DataFrame, categories: DataFrame) -> DataFrame:
    """Per hotel and category on sale: its offers and how many suppliers have it.

    Re-deliveries count once; suppliers that sell no rooms and offers without a hotel are left
    out.  ``categories`` gives the category in force of each ``offer_id``.
    """
    columns = ["offer_id", "id", "id_agencia", "hotel_code", "nombre", "source_time", "loaded_at"]
    first = drop_excluded_suppliers(dedupe_offers(offers.where("hotel_code IS NOT NULL").select(columns)), agencies)
    rows = first.select("offer_id", "hotel_code", "id_agencia").join(categories.select("offer_id", "category_id"), "offer_id")
    # Counted per supplier first, so that a hotel with very many offers is combined before the shuffle.
    found = (rows.groupBy("hotel_code", "category_id", "id_agencia").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("hotel_code", "category_id").agg(F.sum("n").alias("offers"), F.count(F.lit(1)).alias("suppliers")))
    return found.select("hotel_code", "category_id", R.category_name(F.col("category_id")).alias("category"), "offers", "suppliers")


def room_type_votes(offers: DataFrame, categories: DataFrame) -> DataFrame:
    """Offers per supplier room type (``id_agencia`` and ``id``) and category."""
    rows = offers.where("id IS NOT NULL").select("offer_id", "id_agencia", "id")
    return (rows.join(categories.select("offer_id", "category_id"), "offer_id")
            .groupBy("id_agencia", "id", "category_id").agg(F.count(F.lit(1)).alias("offers")))


def map_room_types(votes: DataFrame) -> DataFrame:
    """The category of most offers of each room type, the lower id on ties."""
    best = F.max(F.struct("offers", (-F.col("category_id")).alias("id"))).alias("best")
    found = votes.groupBy("id_agencia", "id").agg(best, F.sum("offers").alias("offers"))
    found = found.withColumn("category_id", -F.col("best.id"))
    return found.select("id_agencia", "id", "category_id", R.category_name(F.col("category_id")).alias("category"),
                        "offers", F.col("best.offers").alias("agreeing"))


def wording_gaps(offers: DataFrame) -> DataFrame:
    """Per supplier, the words of texts that match no keyword, with the rows that have them."""
    rows = unmatched_rows(offers, key="id_agencia").where("norm_text != ''")
    words = rows.select("id_agencia", F.explode(F.array_distinct(F.split("norm_text", " "))).alias("word"))
    return words.groupBy("id_agencia", "word").agg(F.count(F.lit(1)).alias("rows"))


def rate_conflicts(offers: DataFrame) -> DataFrame:
    """Offers whose text names both a refundable and a non-refundable rate, unchanged."""
    columns = ["offer_id", "id_agencia", "hotel_code", "nombre"]
    words = F.concat(F.lit(" "), T.normalize("nombre"), F.lit(" "))
    rows = fence(offers.select(*columns, words.alias("_words")))
    refused = F.col("_words").contains("NONREFUNDABLE") | F.col("_words").rlike(_NEGATED)
    granted = F.regexp_replace("_words", _NEGATED, " ").rlike(f" {_RATE} ")
    return rows.where(refused & granted).select(columns)


def suggested_names(assignments: DataFrame, offers: DataFrame, names: DataFrame) -> DataFrame:
    """Per stored cluster, the category that most of its texts' keywords name, beside the reviewer's.

    ``unmatched`` offers have no keyword and no vote.  Noise is left out.
    """
    label = with_rule_label(offers.select("offer_id", "nombre"), name_col=None)
    unmatched = unmatched_rows(offers).select("offer_id", F.lit(True).alias("_none"))
    labelled = label.select("offer_id", "category_id").join(unmatched, "offer_id", "left").select(
        "offer_id", F.when(F.col("_none").isNull(), F.col("category_id")).alias("category_id"))
    rows = distinct_assignments(assignments).where(F.col("cluster") != NOISE).join(labelled, "offer_id")
    votes = rows.groupBy("run_id", "cluster", "category_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.when(F.col("category_id").isNotNull(), F.struct("n", (-F.col("category_id")).alias("id"))))
    found = votes.groupBy("run_id", "cluster").agg(
        F.sum("n").alias("offers"), F.coalesce(F.sum(F.when(F.col("category_id").isNull(), F.col("n"))), F.lit(0)).alias("unmatched"),
        best.alias("best")).withColumn("category_id", -F.col("best.id"))
    latest = names.groupBy("run_id", "cluster").agg(F.max_by("category", "reviewed_at").alias("reviewed"))
    return found.join(latest, ["run_id", "cluster"], "left").select(
        "run_id", "cluster", "offers", "unmatched", "category_id", R.category_name(F.col("category_id")).alias("category"),
        F.coalesce("best.n", F.lit(0)).alias("votes"), "reviewed")


def labelling_batch(offers: DataFrame, audits: DataFrame, size: int = 5000, seed: int = 42) -> DataFrame:
    """``size`` distinct texts without a reviewer's category, spread evenly over the rule categories.

    Texts are drawn by a seeded hash, so the batch does not depend on partitions or row counts.
    """
    seen = audits.where("category_real IS NOT NULL").select(T.match_text("nombre").alias("norm_text")).distinct()
    pool = text_frequency(offers).where("norm_text != ''").join(seen, "norm_text", "left_anti")
    by_hash = Window.partitionBy("category_id").orderBy(F.xxhash64(F.lit(seed), "norm_text"), "norm_text")
    drawn = pool.withColumn("_turn", F.row_number().over(by_hash)).where(F.col("_turn") <= size)
    return drawn.orderBy("_turn", "category_id").limit(size).select("norm_text", "rows", "category_id", "category")
