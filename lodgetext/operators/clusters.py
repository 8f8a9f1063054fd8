"""Operators over stored cluster runs: sizes, summaries, inspection and reviewer names.

Assignment tables may hold exact repeated rows; they are collapsed with ``distinct`` (an
aggregate with map-side combine) before anything is counted.  A noise cluster can hold most
of a run, so per-cluster work never gathers a cluster's rows in one task: counts combine
map-side, and the first-n examples use a window group limit that keeps n rows per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.taxonomy import ROOMS, Taxonomy

NOISE = -1


def distinct_assignments(assignments: DataFrame) -> DataFrame:
    return assignments.select("run_id", "offer_id", "cluster").distinct()


def cluster_summary(assignments: DataFrame) -> DataFrame:
    """Per run: distinct offers, clusters other than noise, noise offers and noise share."""
    a = distinct_assignments(assignments)
    agg = a.groupBy("run_id").agg(
        F.count_distinct("offer_id").alias("offers"),
        F.count_distinct(F.when(F.col("cluster") != NOISE, F.col("cluster"))).cast("int")
        .alias("clusters"),
        F.count_distinct(F.when(F.col("cluster") == NOISE, F.col("offer_id"))).alias("noise"),
    )
    return agg.select("run_id", "offers", "clusters", "noise",
                      (F.col("noise") / F.col("offers")).alias("noise_share"))


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Distinct offers per (run, cluster), noise included, in cluster order."""
    a = distinct_assignments(assignments)
    return (a.groupBy("run_id", "cluster").agg(F.count_distinct("offer_id").alias("offers"))
            .orderBy("run_id", "cluster"))


def attach_clusters(offers: DataFrame, assignments: DataFrame, run_id: int,
                    key: str = "offer_id", text_col: str = "nombre") -> DataFrame:
    """Every offer with its cluster in one run, null where the run did not cluster it."""
    a = (assignments.where(F.col("run_id") == F.lit(run_id))
         .select(key, "cluster").distinct())
    return offers.select(key, text_col).join(a, key, "left").select(key, text_col, "cluster")


def inspect_clusters(assignments: DataFrame, offers: DataFrame, n: int = 10,
                     key: str = "offer_id", text_col: str = "nombre") -> DataFrame:
    """Per (run, cluster): distinct offers and the texts of its n lowest existing offers."""
    a = distinct_assignments(assignments)
    sizes = a.groupBy("run_id", "cluster").agg(F.count_distinct(key).alias("size"))
    w = Window.partitionBy("run_id", "cluster").orderBy(key)
    # Only ids are sorted; the few that are chosen then fetch their texts.
    first_n = (a.join(offers.select(key), key, "left_semi").withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") <= n).join(offers.select(key, text_col), key))
    examples = first_n.groupBy("run_id", "cluster").agg(
        F.array_sort(F.collect_list(F.struct(F.col(key), F.col(text_col)))).alias("_ex"))
    out = sizes.join(examples, ["run_id", "cluster"], "left")
    return out.select(
        "run_id", "cluster", "size",
        F.coalesce(F.transform("_ex", lambda e: e[text_col]),
                   F.array().cast("array<string>")).alias("examples"),
    )


def names_in_force(names: DataFrame, taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Per (run, cluster), the latest reviewer name, trimmed and upper-cased, if a category."""
    latest = names.groupBy("run_id", "cluster").agg(
        F.max_by("category", "reviewed_at").alias("category"))
    name = F.upper(F.trim(F.col("category")))
    cat_id = R.category_id_of(name, taxonomy)
    return latest.select("run_id", "cluster", cat_id.alias("category_id")).where(
        F.col("category_id").isNotNull())


def cluster_training_set(assignments: DataFrame, names: DataFrame, offers: DataFrame,
                         taxonomy: Taxonomy = ROOMS, key: str = "offer_id",
                         text_col: str = "nombre") -> DataFrame:
    """Offers of named clusters, labelled with the cluster's category, with their text."""
    a = distinct_assignments(assignments)
    named = a.join(names_in_force(names, taxonomy), ["run_id", "cluster"], "inner")
    joined = named.join(offers.select(key, text_col), key, "inner")
    return joined.select("run_id", key, "cluster", text_col, "category_id",
                         R.category_name(F.col("category_id"), taxonomy).alias("category"))
