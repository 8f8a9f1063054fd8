"""Profiling of a description table: per-row profile columns and summary aggregates.

Summaries are single-pass aggregates with map-side partial aggregation, so a hot supplier
or a text repeated millions of times never concentrates raw rows in one task.  Exact
quantiles use Spark's ``percentile``, whose buffer is a count per distinct value: text
lengths have a few thousand distinct values at most, so the buffer stays small whatever the
row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.functions import text as T


def profiled_rows(df: DataFrame, text_col: str = "nombre") -> DataFrame:
    """Input columns plus language, keywords, length and the two raw-text flags."""
    t = F.col(text_col)
    return df.select(
        *df.columns,
        T.language_guess(t).alias("language"),
        T.profile_keywords(t).alias("keywords"),
        T.char_length(t).alias("desc_length"),
        T.rate_pattern(t).alias("has_rate_info"),
        T.bed_pattern(t).alias("has_bed_info"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, non-null count and row count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("c"), "_rows").select(
        "c.position", "c.column_name", "c.data_type", "c.non_null", F.col("_rows").alias("rows")
    )


def preview(df: DataFrame, key: str = "offer_id", n: int = 5) -> DataFrame:
    """The n rows with the lowest key (a top-n: each task keeps only its n smallest)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def language_distribution(df: DataFrame, text_col: str = "nombre") -> DataFrame:
    return (
        df.select(T.language_guess(F.col(text_col)).alias("language"))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def keyword_distribution(df: DataFrame, text_col: str = "nombre") -> DataFrame:
    """Rows per profile keyword, UNKNOWN included (each keyword counts once per row)."""
    return (
        df.select(F.explode(T.profile_keywords(F.col(text_col))).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def length_stats(df: DataFrame, text_col: str = "nombre") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of text length."""
    n = T.char_length(F.col(text_col)).cast("double")
    x = df.select(n.alias("len"))
    q = F.percentile(F.col("len"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return x.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("len").alias("mean"),
        F.stddev_samp("len").alias("std"),
        F.min("len").alias("min"),
        q.alias("_q"),
        F.max("len").alias("max"),
    ).select(
        "count",
        "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def flag_rates(df: DataFrame, text_col: str = "nombre") -> DataFrame:
    """Counts and percentages of rows with rate information and with bed information."""
    t = F.col(text_col)
    x = df.select(T.rate_pattern(t).alias("r"), T.bed_pattern(t).alias("b"))
    agg = x.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("r").alias("rate_rows"),
        F.count_if("b").alias("bed_rows"),
    )
    return agg.select(
        "rows",
        "rate_rows",
        F.try_divide(F.col("rate_rows") * 100.0, F.col("rows")).alias("rate_pct"),
        "bed_rows",
        F.try_divide(F.col("bed_rows") * 100.0, F.col("rows")).alias("bed_pct"),
    )


def profile_report(df: DataFrame, text_col: str = "nombre") -> DataFrame:
    """All profile figures as one long (section, key, value) table of doubles.

    Two passes over the table: one global aggregate for row count, length statistics and
    flags, and one grouped count over (section, key) pairs for languages and keywords.
    """
    t = F.col(text_col)
    x = df.select(
        T.char_length(t).cast("double").alias("len"),
        T.rate_pattern(t).alias("r"),
        T.bed_pattern(t).alias("b"),
    )
    q = F.percentile(F.col("len"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    figures = x.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("len").alias("mean"),
        F.stddev_samp("len").alias("std"),
        F.min("len").alias("min"),
        q.alias("_q"),
        F.max("len").alias("max"),
        F.count_if("r").alias("rate_rows"),
        F.count_if("b").alias("bed_rows"),
    )

    def pct(c: str):
        return F.try_divide(F.col(c) * 100.0, F.col("rows"))

    pairs = [
        ("rows", "count", F.col("rows")),
        ("length", "count", F.col("rows")),
        ("length", "mean", F.col("mean")),
        ("length", "std", F.when(F.col("rows") > 1, F.col("std"))),
        ("length", "min", F.col("min")),
        ("length", "25%", F.col("_q")[0]),
        ("length", "50%", F.col("_q")[1]),
        ("length", "75%", F.col("_q")[2]),
        ("length", "max", F.col("max")),
        ("flags", "rate_rows", F.col("rate_rows")),
        ("flags", "rate_pct", pct("rate_rows")),
        ("flags", "bed_rows", F.col("bed_rows")),
        ("flags", "bed_pct", pct("bed_rows")),
    ]
    entries = [F.struct(F.lit(s).alias("section"), F.lit(k).alias("key"),
                        v.cast("double").alias("value")) for s, k, v in pairs]
    fixed = figures.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    keyed = df.select(
        F.concat(
            F.array(F.struct(F.lit("language").alias("section"),
                             T.language_guess(t).alias("key"))),
            F.transform(T.profile_keywords(t),
                        lambda k: F.struct(F.lit("keyword").alias("section"), k.alias("key"))),
        ).alias("pairs")
    )
    counted = (
        keyed.select(F.explode("pairs").alias("p"))
        .groupBy("p.section", "p.key")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    return fixed.unionByName(counted)


def approx_distinct_texts(df: DataFrame, group_col: str = "id_agencia",
                          text_col: str = "nombre", lg_k: int = 14) -> DataFrame:
    """Per group, the exact row count and an HLL estimate of distinct normalised texts.

    The sketch (lgConfigK 14, about 0.8% standard error) is a fixed 16 KB per group whatever
    the row count and merges map-side, so the shuffle carries sketches, not texts.  In its
    list and set modes it counts small cardinalities exactly.
    """
    # Sketches skip empty strings, so every text gets a first character.
    norm = F.concat(F.lit("="), T.normalize(F.col(text_col)))
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(norm, lg_k)).cast("double").alias("approx_texts"),
    )


def approx_length_quantiles(df: DataFrame, group_col: str = "id_agencia",
                            text_col: str = "nombre", accuracy: int = 10000) -> DataFrame:
    """Per group, approximate 50th, 90th and 99th percentiles of text length.

    Greenwald-Khanna summaries with rank error 1/accuracy (0.01% by default) merge map-side;
    every returned value is one of the group's actual lengths.
    """
    n = T.char_length(F.col(text_col))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        group_col,
        "rows",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
