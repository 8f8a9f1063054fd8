"""Keeping a saved classifier up to date with reviewers' decisions, month by month."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgetext.functions.text import utc_month
from lodgetext.operators.counted_bayes import add_counts, classifier_of, term_counts
from lodgetext.operators.labelling import fence, with_rule_label
from lodgetext.operators.reviews import named_texts
from lodgetext.plans.jobs import JobResult
from lodgetext.sources.model_store import RoomClassifier
from lodgetext.sources.sinks import write_and_reload, write_table
from lodgetext.sources.tables import finished_folders, new_run_dir, read_table

MONTH_ROW = "month date, audits bigint, model_correct bigint, rule_correct bigint"


def _learned_months(spark: SparkSession, run: str) -> dict[date, str]:
    """Months that a run has finished, with their folders; the row of figures is written last."""
    folders = [f.rsplit("/", 1)[0] for f in finished_folders(spark, f"{run}/months/*/figures")]
    return {date.fromisoformat(re.search(r"/(\d{4}-\d\d-\d\d)-\w+$", f)[1]): f for f in folders}


def _audits_by_month(spark: SparkSession, audits: DataFrame, after: date | None, path: str) -> DataFrame:
    """Audits of later months, written by month: text, reviewer's category, whether the rules agree."""
    rows = audits.where("reviewed_at IS NOT NULL")
    if after:
        next_month = datetime(after.year + after.month // 12, after.month % 12 + 1, 1, tzinfo=timezone.utc)
        rows = rows.where(F.col("reviewed_at") >= F.timestamp_seconds(F.lit(int(next_month.timestamp()))))
    rows = with_rule_label(named_texts(rows, "reviewed_at"), "nombre", id_col="rule_id", name_col=None)
    rows = rows.select("norm_text", F.col("category_id").alias("label"), utc_month("reviewed_at").alias("month"),
                       (F.col("rule_id") == F.col("category_id")).alias("rule_right"))
    # Rebalancing gives a small month one file and a large one several.
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return spark.read.schema("norm_text string, label int, rule_right boolean, month date").parquet(path)


def update_model_monthly_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             resume: str | None = None) -> JobResult:
    """Test the classifier on each month's audits, then let it learn from them.

    Every month leaves its counts, a classifier ready for the scoring job, and its row of
    figures.  To go on after a stop, or when new months have come in, pass the run's folder as
    ``resume``: months that were learned stay as they are, and their audits are not read again.
    """
    run = resume or new_run_dir(spark, "update_model_monthly", out_dir)
    learned = _learned_months(spark, run)
    last = max(learned, default=None)
    rows = _audits_by_month(spark, read_table(spark, tables_dir, "audited_offers"), last,
                            f"{run}/audits-{uuid.uuid4().hex[:8]}")
    classifier = RoomClassifier.load(spark, f"{learned[last]}/model") if last else None
    for month in sorted(r[0] for r in rows.select("month").distinct().collect()):
        part = rows.where(F.col("month") == month)
        tested, right = part, F.lit(None).cast("long")
        if classifier:
            tested = fence(replace(classifier, cleans=False).classify(part, "norm_text"))
            right = F.count_if(F.col("category_id") == F.col("label"))
        folder = f"{run}/months/{month}-{uuid.uuid4().hex[:8]}"
        counts = term_counts(part)
        if last:
            counts = add_counts(spark.read.parquet(f"{learned[last]}/counts"), counts)
        classifier = classifier_of(write_and_reload(spark, counts, f"{folder}/counts"))
        classifier.save(spark, f"{folder}/model")
        write_table(tested.agg(F.count(F.lit(1)).alias("audits"), right.alias("model_correct"),
                               F.count_if("rule_right").alias("rule_correct")).select(F.lit(month).alias("month"), "*"),
                    f"{folder}/figures", 1)
        learned[month], last = folder, month
    if not learned:
        return JobResult(run, spark.createDataFrame([], MONTH_ROW))
    main = spark.read.schema(MONTH_ROW).parquet(*(f"{f}/figures" for f in learned.values()))
    return JobResult(run, main, {"model": f"{learned[last]}/model"}, {"months": len(learned)})


def update_model_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of audits, how often the model kept so far and the rules agree with reviewers."""
    return update_model_monthly_job(spark, tables_dir).main
