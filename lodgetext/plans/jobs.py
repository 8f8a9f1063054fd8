"""Batch jobs: read the tables, run the operators, write every output into a run folder.

Each job takes the folder holding the input tables and, optionally, an output folder
(default: a run folder under the session's shared work folder).  It returns a ``JobResult``
with the paths it wrote and its main output read back from storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.operators import clusters, labelling, metrics, profiling, reviews, scoring, suppliers
from lodgetext.operators import features as FT
from lodgetext.operators import training
from lodgetext.operators.models import MODEL_NAMES, ModelSettings, fit
from lodgetext.sources.csv_io import read_unkeyed_csv
from lodgetext.sources.model_store import RoomClassifier
from lodgetext.sources.sinks import write_and_reload, write_table
from lodgetext.sources.tables import (finished_folders, new_run_dir, path_exists, read_table,
                                      require_columns, work_root)
from lodgetext.taxonomy import REVIEW_THRESHOLD


@dataclass
class JobResult:
    run_dir: str
    main: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)
    figures: dict = field(default_factory=dict)


def label_offers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     text_col: str = "nombre") -> JobResult:
    """Label every description by the keyword rules and write the labelled training table."""
    offers = require_columns(read_table(spark, tables_dir, "room_offers"), text_col)
    run = new_run_dir(spark, "label_offers", out_dir)
    labelled = labelling.labeled_dataset(offers.select("offer_id", "id", text_col), text_col)
    path = f"{run}/labelled"
    main = write_and_reload(spark, labelled, path)
    return JobResult(run, main, {"labelled": path})


def label_unkeyed_csv_job(spark: SparkSession, path: str, out_dir: str | None = None,
                          text_col: str = "nombre") -> JobResult:
    """Label a supplier's CSV delivery that has no ids; each row gets its number as id."""
    rows = read_unkeyed_csv(spark, path, (("id_agencia", "int"), (text_col, "string")), text_col)
    run = new_run_dir(spark, "label_unkeyed_csv", out_dir)
    main = write_and_reload(spark, labelling.with_rule_label(rows, text_col), f"{run}/labelled")
    return JobResult(run, main, {"labelled": f"{run}/labelled"})


def profile_offers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       text_col: str = "nombre") -> JobResult:
    """Profile descriptions: write the profiled rows and the long table of summary figures."""
    offers = require_columns(read_table(spark, tables_dir, "room_offers"), text_col)
    offers = offers.select("offer_id", "id", text_col)
    run = new_run_dir(spark, "profile_offers", out_dir)
    rows_path, report_path = f"{run}/profiled", f"{run}/profile_report"
    main = write_and_reload(spark, profiling.profiled_rows(offers, text_col), rows_path)
    # The report is computed from the written rows' source columns, one more pair of scans.
    write_table(profiling.profile_report(main.select(text_col), text_col), report_path, 1)
    return JobResult(run, main, {"profiled": rows_path, "profile_report": report_path})


def clean_supplier_offers_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> JobResult:
    """Drop offers of suppliers that sell no rooms; write the clean table and supplier counts."""
    offers = read_table(spark, tables_dir, "room_offers")
    agencies = read_table(spark, tables_dir, "agencies")
    run = new_run_dir(spark, "clean_supplier_offers", out_dir)
    clean_path, counts_path = f"{run}/offers", f"{run}/agency_offer_counts"
    main = write_and_reload(spark, suppliers.drop_excluded_suppliers(offers, agencies),
                            clean_path)
    write_table(suppliers.agency_offer_counts(offers, agencies), counts_path, 1)
    return JobResult(run, main, {"offers": clean_path, "agency_offer_counts": counts_path})


def dedupe_offers_job(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> JobResult:
    """Collapse re-delivered offers to their first load and write the result."""
    offers = read_table(spark, tables_dir, "room_offers")
    run = new_run_dir(spark, "dedupe_offers", out_dir)
    path = f"{run}/offers"
    main = write_and_reload(spark, suppliers.dedupe_offers(offers), path)
    return JobResult(run, main, {"offers": path})


def audit_offers_rules_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           text_col: str = "nombre") -> JobResult:
    """Label reviewer-labelled descriptions by the rules; write audited and wrong rows."""
    audited = require_columns(read_table(spark, tables_dir, "audited_offers"), text_col)
    run = new_run_dir(spark, "audit_offers_rules", out_dir)
    rows = metrics.audit_with_rules(audited, text_col=text_col)
    audited_path, wrong_path = f"{run}/audited", f"{run}/wrong"
    main = write_and_reload(spark, rows, audited_path)
    write_table(metrics.audit_errors(main), wrong_path)
    figures = metrics.audit_summary(main).first().asDict()
    return JobResult(run, main, {"audited": audited_path, "wrong": wrong_path}, figures)


def review_queue_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     threshold: float = REVIEW_THRESHOLD) -> JobResult:
    """Queue stored model scores whose confidence is below the threshold; write the queue."""
    scores = read_table(spark, tables_dir, "class_scores")
    run = new_run_dir(spark, "review_queue", out_dir)
    rows = scoring.scored(scores).select("offer_id", "model", "category_id", "category",
                                         "confidence")
    path = f"{run}/review_queue"
    main = write_and_reload(spark, scoring.review_queue(rows, threshold), path)
    return JobResult(run, main, {"review_queue": path})


def attach_clusters_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run_id: int = 1) -> JobResult:
    """Attach one stored clustering run to every description; write the clustered table."""
    offers = read_table(spark, tables_dir, "room_offers")
    assignments = read_table(spark, tables_dir, "cluster_assignments")
    run = new_run_dir(spark, "attach_clusters", out_dir)
    path = f"{run}/clustered"
    main = write_and_reload(spark, clusters.attach_clusters(offers, assignments, run_id), path)
    return JobResult(run, main, {"clustered": path})


def inspect_clusters_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         n: int = 10, assignments_path: str | None = None) -> JobResult:
    """Reload stored assignments, count each cluster and list its first texts; write it."""
    offers = read_table(spark, tables_dir, "room_offers")
    assignments = (spark.read.parquet(assignments_path) if assignments_path
                   else read_table(spark, tables_dir, "cluster_assignments"))
    run = new_run_dir(spark, "inspect_clusters", out_dir)
    path = f"{run}/inspection"
    main = write_and_reload(spark, clusters.inspect_clusters(assignments, offers, n), path)
    return JobResult(run, main, {"inspection": path})


def cluster_training_set_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> JobResult:
    """Label offers of reviewer-named clusters with the cluster's category; write them."""
    offers = read_table(spark, tables_dir, "room_offers")
    assignments = read_table(spark, tables_dir, "cluster_assignments")
    names = read_table(spark, tables_dir, "cluster_names")
    run = new_run_dir(spark, "build_cluster_training_set", out_dir)
    path = f"{run}/training_set"
    main = write_and_reload(spark, clusters.cluster_training_set(assignments, names, offers),
                            path)
    return JobResult(run, main, {"training_set": path})


# --- Training, scoring and model audits -------------------------------------------------------


def _latest_model_marker(spark: SparkSession, tables_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/models/room_classifier-{key}"


def _compare_models(train: DataFrame, key: str, models: tuple[str, ...], folds: int,
                    settings: ModelSettings | None):
    """Cross-validates the families, then fits each to all training rows.

    Returns mean and deviation of the accuracy per family, the best family (the earlier one
    on ties), the features and the fitted models.
    """
    cv = training.cross_validate(train, list(models), folds, settings, key=key)
    board = {r["model"]: (r["m"], r["s"]) for r in cv.groupBy("model").agg(
        F.avg("accuracy").alias("m"), F.stddev_pop("accuracy").alias("s")).collect()}
    # One after the other and after the folds, so that each time is that of a fit alone.
    tfidf = FT.TfidfFeatures.fit(train)
    feats = tfidf.transform(train.select(key, "label", "terms")).persist(
        StorageLevel.MEMORY_AND_DISK)
    feats.count()
    fitted = {m: fit(m, feats, "label", max(len(tfidf.terms), 1), settings, key=key) for m in models}
    feats.unpersist()
    return board, max(models, key=lambda m: (board[m][0], -models.index(m))), tfidf, fitted


def _leaderboard(spark: SparkSession, board: dict, best: str, fitted: dict, holdout: float | None) -> DataFrame:
    rows = [(m, float(board[m][0]), float(board[m][1]), float(fitted[m].train_time), m == best,
             float(holdout) if m == best and holdout is not None else None) for m in fitted]
    return spark.createDataFrame(rows, "model string, cv_accuracy double, cv_std double, train_time double, "
                                       "selected boolean, holdout_accuracy double")


def train_on_reviews_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         models: tuple[str, ...] = MODEL_NAMES, settings: ModelSettings | None = None,
                         folds: int = 5) -> JobResult:
    """Learn reviewers' categories of distinct texts, and compare model and rules on held-out texts.

    Writes the predictions, the leaderboard, accuracy and macro F1 of both on the held-out
    texts, and the selected model.
    """
    run = new_run_dir(spark, "train_on_reviews", out_dir)
    agreed = reviews.agreed_texts(reviews.text_votes(read_table(spark, tables_dir, "audited_offers")))
    rows = FT.with_split(agreed.select("norm_text", F.col("category_id").alias("label")), "norm_text")
    rows = FT.with_terms(rows, "norm_text").persist(StorageLevel.MEMORY_AND_DISK)
    board, best, tfidf, fitted = _compare_models(rows.where("split = 'train'"), "norm_text", models, folds, settings)
    classifier = RoomClassifier(tfidf, fitted[best])
    classifier.save(spark, f"{run}/model")
    found = classifier.classify(rows.select("norm_text", "label", "split"), "norm_text").withColumnRenamed(
        "category_id", "model_id").drop("category")
    found = labelling.with_rule_label(found, "norm_text", id_col="rule_id", name_col=None)
    main = write_and_reload(spark, found.select(
        "norm_text", F.col("label").alias("category_id"), (F.col("split") == "test").alias("held_out"),
        "model_id", "rule_id"), f"{run}/predictions")
    rows.unpersist()
    held = main.where("held_out")
    quality = [metrics.classification_report(metrics.pair_counts(held, "category_id", f"{by}_id").withColumnsRenamed(
        {"category_id": "truth", f"{by}_id": "pred"})).withColumn("predictor", F.lit(by)) for by in ("model", "rule")]
    write_table(quality[0].unionByName(quality[1]), f"{run}/quality", 1)
    holdout = held.agg(F.avg((F.col("model_id") == F.col("category_id")).cast("double"))).first()[0]
    write_table(_leaderboard(spark, board, best, fitted, holdout), f"{run}/leaderboard", 1)
    return JobResult(run, main, {k: f"{run}/{k}" for k in ("predictions", "quality", "leaderboard", "model")},
                     {"selected": best, "holdout_accuracy": holdout})


def train_room_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              models: tuple[str, ...] = MODEL_NAMES,
                              settings: ModelSettings | None = None, folds: int = 5,
                              text_col: str = "nombre") -> JobResult:
    """Label by rules, hold out 30%, cross-validate the families, keep and evaluate the best.

    Writes the labelled table, the leaderboard, the hold-out report and confusion counts,
    the misclassified hold-out rows and the selected model (fitted on the training rows).
    """
    offers = require_columns(read_table(spark, tables_dir, "room_offers"), text_col)
    run = new_run_dir(spark, "train_room_classifier", out_dir)
    out = {k: f"{run}/{k}" for k in ("labelled", "leaderboard", "report", "confusion",
                                     "misclassified", "model")}
    write_table(labelling.labeled_dataset(offers.select("offer_id", "id", text_col), text_col),
                out["labelled"])
    rows = training.labelled_terms(offers, text_col=text_col).persist(
        StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")

    board, best, tfidf, fitted = _compare_models(train, "offer_id", models, folds, settings)
    classifier = RoomClassifier(tfidf, fitted[best])
    held = classifier.classify(test.select("offer_id", text_col, "label"), text_col,
                               rounded=True)
    held = held.persist(StorageLevel.MEMORY_AND_DISK)
    holdout_acc = held.agg(F.avg((F.col("category_id") == F.col("label")).cast("double"))
                           ).first()[0]
    pairs = metrics.pair_counts(held.select(F.col("label").alias("truth"),
                                            F.col("category_id").alias("pred")))
    write_table(metrics.classification_report(pairs), out["report"], 1)
    write_table(metrics.confusion_matrix(pairs), out["confusion"], 1)
    wrong = labelling.fence(held).where(F.col("label") != F.col("category_id")).select(
        "offer_id", text_col, F.col("label").alias("true_id"),
        R.category_name(F.col("label")).alias("true_category"),
        F.col("category_id").alias("predicted_id"),
        F.col("category").alias("predicted_category"))
    write_table(wrong, out["misclassified"])
    held.unpersist()
    rows.unpersist()
    classifier.save(spark, out["model"])
    # Markers are append-only: one new file per trained model; readers take the newest.
    stamp = os.path.basename(run)
    spark.createDataFrame([(f"{stamp}\t{out['model']}",)], "line string").coalesce(1) \
        .write.text(f"{_latest_model_marker(spark, tables_dir)}/{stamp}")
    leaderboard = _leaderboard(spark, board, best, fitted, holdout_acc)
    main = write_and_reload(spark, leaderboard, out["leaderboard"], 1)
    return JobResult(run, main, out, {"selected": best, "holdout_accuracy": holdout_acc})


def saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Path of the latest classifier trained on these tables.

    If there is none, one is trained: a single family, since no comparison was asked for.
    """
    marker = _latest_model_marker(spark, tables_dir)
    if path_exists(spark, marker):
        return max(r[0] for r in spark.read.text(f"{marker}/*").collect()).split("\t", 1)[1]
    return train_room_classifier_job(spark, tables_dir, models=("linear_svm",)).outputs["model"]


def score_offers_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                     out_dir: str | None = None, threshold: float = REVIEW_THRESHOLD,
                     text_col: str = "nombre", resume: str | None = None,
                     files_per_slice: int = 1000) -> JobResult:
    """Score every description with a saved classifier; write scored rows and review queue.

    The input files are scored in slices.  To go on after a stop, pass the stopped run's
    folder as ``resume``: slices that were finished stay, and the others are written to new
    folders, so no row is lost or repeated.
    """
    offers = require_columns(read_table(spark, tables_dir, "room_offers"), text_col)
    classifier = RoomClassifier.load(spark, model_path or saved_model_path(spark, tables_dir))
    run = resume or new_run_dir(spark, "score_offers", out_dir)
    files = sorted(offers.inputFiles())
    slices = [files[k:k + files_per_slice] for k in range(0, len(files), files_per_slice)]
    finished = []
    for number, some in enumerate(slices):
        name = hashlib.sha1("\n".join(some).encode()).hexdigest()[:16]
        done = finished_folders(spark, f"{run}/scored/{name}-*")
        if not done:
            part = offers if len(slices) == 1 else spark.read.parquet(*some)
            rows = classifier.classify(part.select("offer_id", "id", text_col), text_col).select(
                "offer_id", "id", text_col, "category_id", "category", "confidence")
            done = [f"{run}/scored/{name}-{uuid.uuid4().hex[:8]}"]
            write_table(rows, done[0])
        finished.append(done[0])
    main = spark.read.parquet(*finished)
    queue_path = f"{run}/review_queue-{uuid.uuid4().hex[:8]}"
    write_table(scoring.review_queue(main, threshold), queue_path)
    return JobResult(run, main, {"scored": f"{run}/scored", "review_queue": queue_path},
                     {"slices": len(slices)})


def audit_offers_model_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                           out_dir: str | None = None, text_col: str = "nombre") -> JobResult:
    """Score reviewer-labelled descriptions with a saved classifier and audit each row."""
    audited = require_columns(read_table(spark, tables_dir, "audited_offers"), text_col)
    classifier = RoomClassifier.load(spark, model_path or saved_model_path(spark, tables_dir))
    run = new_run_dir(spark, "audit_offers_model", out_dir)
    rows = classifier.classify(audited.select("audit_id", "id", text_col, "category_real"),
                               text_col)
    rows = rows.select("audit_id", "id", text_col, "category_id", "category", "category_real",
                       metrics.correct_flag(F.col("category_real"), F.col("category"))
                       .alias("correct"))
    audited_path, wrong_path = f"{run}/audited", f"{run}/wrong"
    main = write_and_reload(spark, rows, audited_path)
    write_table(metrics.audit_errors(main), wrong_path)
    figures = metrics.audit_summary(main).first().asDict()
    return JobResult(run, main, {"audited": audited_path, "wrong": wrong_path}, figures)
