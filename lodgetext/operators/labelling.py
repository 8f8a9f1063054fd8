"""Row-wise labelling operators: normalisation, keyword rules and the labelled feature table.

Every operator here is a narrow projection or filter: no shuffle, no Python worker.  The
normalised and stripped texts are staged as their own columns so that the optimiser keeps
them as one computation per row instead of inlining them into each of the 46 keyword tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.functions import text as T
from lodgetext.taxonomy import IGNORE_TERMS, ROOMS, Taxonomy

_NORM = "_norm"
_STRIPPED = "_stripped"
_SCORES = "_scores"


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimiser from copying computed columns into filters placed above.

    Spark pushes a filter below a projection by substituting the projected expressions into
    the condition; for the rule columns that means evaluating the whole rule set a second
    time inside the filter (and, nested, far more than twice).  Passing the rows through a
    one-element ``inline`` generator keeps filters on its outputs above it, so each row's
    labels are computed once.  The generator is narrow and code-generated.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def with_norm(df: DataFrame, text_col: str = "nombre", out: str = "norm_text") -> DataFrame:
    return df.withColumn(out, T.normalize(F.col(text_col)))


def with_rule_scores(df: DataFrame, text_col: str = "nombre", taxonomy: Taxonomy = ROOMS,
                     ignore_terms: tuple[str, ...] = IGNORE_TERMS,
                     norm_col: str | None = None, out: str = _SCORES) -> DataFrame:
    """Adds the per-category keyword scores of the standard rules as an array column."""
    created = norm_col is None
    if created:
        df = df.withColumn(_NORM, T.normalize(F.col(text_col)))
        norm_col = _NORM
    df = df.withColumn(_STRIPPED, T.strip_terms(F.col(norm_col), ignore_terms))
    df = df.withColumn(out, R.keyword_scores(F.col(_STRIPPED), taxonomy))
    return df.drop(_STRIPPED, _NORM) if created else df.drop(_STRIPPED)


def with_rule_label(df: DataFrame, text_col: str = "nombre", taxonomy: Taxonomy = ROOMS,
                    id_col: str = "category_id", name_col: str | None = "category",
                    norm_col: str | None = None, keep_scores: bool = False) -> DataFrame:
    """Adds the rule category id (and name) of a text column; null text counts as ''."""
    df = with_rule_scores(df, text_col, taxonomy, norm_col=norm_col)
    df = df.withColumn(id_col, R.best_category(F.col(_SCORES), taxonomy))
    if name_col:
        df = df.withColumn(name_col, R.category_name(F.col(id_col), taxonomy))
    return df if keep_scores else df.drop(_SCORES)


def with_weighted_label(df: DataFrame, text_col: str = "nombre", taxonomy: Taxonomy = ROOMS,
                        id_col: str = "category_id", name_col: str | None = "category",
                        norm_col: str | None = None) -> DataFrame:
    """Adds the category of the weighted rules (whole words count double, two boosts)."""
    created = norm_col is None
    if created:
        df = df.withColumn(_NORM, T.normalize(F.col(text_col)))
    src = norm_col or _NORM
    df = df.withColumn(_SCORES, R.weighted_scores(F.col(src), taxonomy))
    df = df.withColumn(id_col, R.best_category(F.col(_SCORES), taxonomy))
    if name_col:
        df = df.withColumn(name_col, R.category_name(F.col(id_col), taxonomy))
    return df.drop(_SCORES, _NORM) if created else df.drop(_SCORES)


def normalized(df: DataFrame, key: str = "offer_id", text_col: str = "nombre") -> DataFrame:
    """Key, normalised text and a flag for a missing text."""
    return df.select(
        key,
        T.match_text(text_col).alias("norm_text"),
        F.col(text_col).isNull().alias("text_error"),
    )


def cleaned(df: DataFrame, key: str = "offer_id", text_col: str = "nombre") -> DataFrame:
    return df.select(key, T.clean_text(F.col(text_col)).alias("clean_text"))


def stripped(df: DataFrame, key: str = "offer_id", text_col: str = "nombre") -> DataFrame:
    return df.select(key, T.strip_terms(T.normalize(F.col(text_col))).alias("stripped"))


def rule_labels(df: DataFrame, key: str = "offer_id", text_col: str = "nombre",
                taxonomy: Taxonomy = ROOMS) -> DataFrame:
    return with_rule_label(df.select(key, text_col), text_col, taxonomy).select(
        key, "category_id", "category")


def weighted_labels(df: DataFrame, key: str = "offer_id", text_col: str = "nombre",
                    taxonomy: Taxonomy = ROOMS) -> DataFrame:
    return with_weighted_label(df.select(key, text_col), text_col, taxonomy).select(
        key, "category_id", "category")


def labeled_dataset(df: DataFrame, text_col: str = "nombre",
                    taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Input columns plus the rule label and the 18 integer features used for training.

    Features: raw text length, word count of the normalised text, bed and non-refundable
    flags, and one keyword flag per category (ignore terms not removed).
    """
    df = df.withColumn(_NORM, T.normalize(F.col(text_col)))
    df = with_rule_label(df, text_col, taxonomy, norm_col=_NORM)
    norm = F.col(_NORM)
    features: list[Column] = [
        T.char_length(F.col(text_col)).alias("text_length"),
        T.word_count(norm).alias("word_count"),
        T.bed_flag(norm).alias("has_bed_info"),
        T.rate_flag(norm).alias("has_rate_info"),
        *R.category_flags(norm, taxonomy),
    ]
    return df.select(*[c for c in df.columns if c != _NORM], *features)


def rule_set_agreement(df: DataFrame, text_col: str = "nombre",
                       taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Counts of rows per pair (standard rule category, weighted rule category)."""
    x = df.select(T.normalize(F.col(text_col)).alias(_NORM + "_s"))
    x = with_rule_label(x, taxonomy=taxonomy, id_col="rule_id", name_col=None,
                        norm_col=_NORM + "_s")
    x = with_weighted_label(x, taxonomy=taxonomy, id_col="weighted_id", name_col=None,
                            norm_col=_NORM + "_s")
    out = x.groupBy("rule_id", "weighted_id").agg(F.count(F.lit(1)).alias("rows"))
    return out.select(
        "rule_id",
        R.category_name(F.col("rule_id"), taxonomy).alias("rule_category"),
        "weighted_id",
        R.category_name(F.col("weighted_id"), taxonomy).alias("weighted_category"),
        "rows",
        (F.col("rule_id") == F.col("weighted_id")).alias("same"),
    )


def ambiguous_rows(df: DataFrame, key: str = "offer_id", text_col: str = "nombre",
                   taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Rows whose text scores in two or more categories, with the names of all of them."""
    x = with_rule_label(df.select(key, text_col), text_col, taxonomy, keep_scores=True)
    names = F.array(*[F.lit(c) for c in taxonomy.categories])
    matched = F.filter(
        F.transform(F.col(_SCORES), lambda s, i: F.when(s > 0, F.element_at(names, i + 1))),
        lambda v: v.isNotNull(),
    )
    x = fence(x.withColumn("_hits", F.size(F.filter(F.col(_SCORES), lambda s: s > 0))))
    x = x.where(F.col("_hits") >= 2)
    return x.select(key, text_col, matched.alias("matched"), "category_id", "category")


def unmatched_rows(df: DataFrame, key: str = "offer_id", text_col: str = "nombre",
                   taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Rows whose text matches no keyword and only falls to the default category."""
    x = df.select(key, text_col).withColumn("norm_text", T.match_text(text_col))
    x = with_rule_scores(x, taxonomy=taxonomy, norm_col="norm_text")
    x = fence(x.withColumn("_top", F.array_max(F.col(_SCORES))))
    return x.where(F.col("_top") == 0).select(key, text_col, "norm_text")
