"""Supplier-level operators: product screening, per-supplier counts and re-delivery cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgetext.functions import rules as R
from lodgetext.functions import text as T
from lodgetext.operators.labelling import with_rule_label
from lodgetext.taxonomy import ROOMS, Taxonomy


def excluded_flag(products: F.Column) -> F.Column:
    """A supplier sells no rooms when its products text omits ROOM or says NO ROOM.

    Unknown (null) products keep the supplier.
    """
    up = F.upper(products)
    return F.coalesce(~up.contains("ROOM") | up.contains("NO ROOM"), F.lit(False))


def agency_offer_counts(offers: DataFrame, agencies: DataFrame,
                        key: str = "id_agencia") -> DataFrame:
    """Rows per supplier, suppliers without rows included, unknown suppliers added."""
    counts = offers.groupBy(key).agg(F.count(F.lit(1)).alias("offers"))
    a = agencies.select(key, "agency_name", "products")
    joined = a.join(counts, key, "full_outer")
    return joined.select(
        key,
        "agency_name",
        "products",
        F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers"),
        excluded_flag(F.col("products")).alias("excluded"),
    )


def drop_excluded_suppliers(offers: DataFrame, agencies: DataFrame,
                            key: str = "id_agencia") -> DataFrame:
    """Offers of suppliers that sell rooms (or whose products are unknown), unchanged."""
    excluded = agencies.where(excluded_flag(F.col("products"))).select(key)
    return offers.join(excluded, key, "left_anti").select(offers.columns)


# Packing (timestamp, long) into one DECIMAL(38, 0) that orders like the pair: microseconds
# shifted to be positive times 10^20, plus the key shifted by 2^63.  Spark timestamps span
# years 1 to 9999 (|micros| < 3e17), so the packed value stays below 10^38.
_TIME_SHIFT = 10**17
_KEY_SHIFT = 2**63
_SCALE = 10**20


def _pack(ts: F.Column, key: F.Column) -> F.Column:
    dec = "decimal(38,0)"
    return ((F.unix_micros(ts).cast(dec) + F.lit(_TIME_SHIFT).cast(dec)) * F.lit(str(_SCALE)).cast(dec)
            + key.cast(dec) + F.lit(str(_KEY_SHIFT)).cast(dec))


def _unpack(packed: F.Column) -> tuple[F.Column, F.Column]:
    dec = "decimal(38,0)"
    scale = F.lit(str(_SCALE)).cast(dec)
    key = (packed % scale - F.lit(str(_KEY_SHIFT)).cast(dec)).cast("long")
    micros = (F.floor(packed / scale) - F.lit(_TIME_SHIFT)).cast("long")
    return F.timestamp_micros(micros), key


def dedupe_offers(df: DataFrame,
                  group_cols: tuple[str, ...] = ("id", "id_agencia", "hotel_code", "nombre",
                                                 "source_time"),
                  order_cols: tuple[str, ...] = ("loaded_at", "offer_id")) -> DataFrame:
    """One row per group of re-deliveries: the first load, plus the group's row count.

    Grouping treats nulls as equal.  When the row's only other columns are the load time and
    the key, the first load is the minimum of the two packed into one decimal, which keeps a
    hash aggregate with map-side combine (a heavily re-delivered offer costs one partial row
    per task).  Otherwise the minimum of a struct ordered by load time then key is kept.
    """
    rest = [c for c in df.columns if c not in group_cols and c not in order_cols]
    time_col, key_col = order_cols
    if not rest and df.schema[key_col].dataType.simpleString() in ("bigint", "int") \
            and df.schema[time_col].dataType.simpleString() == "timestamp":
        agg = df.groupBy(*group_cols).agg(
            F.min(_pack(F.col(time_col), F.col(key_col))).alias("_first"),
            F.count(F.lit(1)).alias("copies"))
        ts, key = _unpack(F.col("_first"))
        firsts = {time_col: ts, key_col: key.cast(df.schema[key_col].dataType)}
        return agg.select(*[F.col(c) if c in group_cols else firsts[c].alias(c)
                            for c in df.columns], "copies")
    first = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest]))
    agg = df.groupBy(*group_cols).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    cols = [F.col(c) if c in group_cols else F.col(f"_first.{c}") for c in df.columns]
    return agg.select(*[c.alias(n) for c, n in zip(cols, df.columns)], "copies")


def text_frequency(df: DataFrame, text_col: str = "nombre", group_col: str = "id_agencia",
                   taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Distinct normalised texts with row count, supplier spread and rule category.

    Rows are first reduced to distinct (text, supplier) pairs with counts; the rules then run
    once per distinct text after the shuffle instead of once per row.
    """
    pairs = (
        df.select(T.match_text(text_col).alias("norm_text"), group_col)
        .groupBy("norm_text", group_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_text = pairs.groupBy("norm_text").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("agencies"))
    labelled = with_rule_label(per_text, taxonomy=taxonomy, norm_col="norm_text")
    return labelled.select("norm_text", "rows", "agencies", "category_id", "category")


def agency_category_mix(df: DataFrame, text_col: str = "nombre", group_col: str = "id_agencia",
                        taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Per supplier and rule category: rows and their share of the supplier's rows."""
    x = with_rule_label(df.select(group_col, text_col), text_col, taxonomy, name_col=None)
    counts = x.groupBy(group_col, "category_id").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the small per-(supplier, category) counts, never over raw rows.
    total = F.sum("rows").over(Window.partitionBy(group_col))
    return counts.select(
        group_col,
        "category_id",
        R.category_name(F.col("category_id"), taxonomy).alias("category"),
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def category_rate_summary(df: DataFrame, text_col: str = "nombre",
                          taxonomy: Taxonomy = ROOMS) -> DataFrame:
    """Rows per rule category and the share of them sold at a non-refundable rate."""
    x = df.select(T.normalize(F.col(text_col)).alias("_n"))
    x = with_rule_label(x, taxonomy=taxonomy, name_col=None, norm_col="_n")
    x = x.select("category_id", T.rate_flag(F.col("_n")).alias("nr"))
    agg = x.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("nr").cast("bigint").alias("nonrefundable"))
    return agg.select(
        "category_id",
        R.category_name(F.col("category_id"), taxonomy).alias("category"),
        "offers",
        "nonrefundable",
        (F.col("nonrefundable") / F.col("offers")).alias("nonrefundable_share"),
    )
