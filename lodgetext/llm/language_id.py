"""Language identification that weighs the text against what its surroundings claim."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.llm.words import slices
from lodgetext.session import ship_library

UNKNOWN = "und"
GRAM_BUCKETS = 1 << 16
MOST_GRAMS = 200      # a longer text counts like this many independent letter grams
AT_ONCE = 32          # languages whose counts or scores are worked on together, to bound memory
IN_MEMORY = 256       # languages whose frequencies a task holds (0.26 MB each); more take further passes
RULED_OUT = 30.0      # a text rules out languages whose log-likelihood is this far below its best
PRIOR_ROWS = 20.0     # weight of the wider level's shares, in rows, when a level is smoothed


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and a table of their hashed byte trigrams: ``language`` (its place), ``bucket``, ``n``."""

    languages: tuple[str, ...]
    counts: DataFrame

    def log_probabilities(self, first: int) -> np.ndarray:
        """Smoothed log-frequencies (bucket by language) of the IN_MEMORY languages from ``first`` on.

        The last row, for places without a trigram, is all zeros.
        """
        last = min(first + IN_MEMORY, len(self.languages))
        table = np.zeros((GRAM_BUCKETS + 1, last - first), np.float32)
        for start in range(first, last, AT_ONCE):
            end = min(start + AT_ONCE, last)
            some = self.counts.where(F.col("language").between(start, end - 1)).toPandas()
            counts = np.full((GRAM_BUCKETS + 1, end - start), 0.5)
            counts[some["bucket"], some["language"] - start] += some["n"]
            table[:, start - first:end - first] = np.log(counts / counts.sum(axis=0))
        table[GRAM_BUCKETS] = 0.0
        return table


def _gram_buckets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of neighbouring texts, GRAM_BUCKETS where there is none; where letters
    stand; and the texts' borders."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 2, np.uint32)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    borders = offsets - offsets[0]
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | (data >= 0x80)
    data = np.where(letter, data, 0x20)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    grams[~(letter[:-2] | letter[1:-1] | letter[2:])] = GRAM_BUCKETS
    for k in (1, 2):  # trigrams that reach into the next text
        grams[borders[1:][borders[1:] >= k] - k] = GRAM_BUCKETS
    return grams, letter[:size], borders


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gram counts by language, handed on whenever those of AT_ONCE languages are held."""
    counts: dict[int, np.ndarray] = {}

    def held() -> Iterator[pa.RecordBatch]:
        for language, n in counts.items():
            bucket = np.flatnonzero(n[:GRAM_BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(bucket), language, np.int32)), pa.array(bucket.astype(np.int32)),
                 pa.array(n[bucket])], ["language", "bucket", "n"])
        counts.clear()

    for batch in batches:
        for some in slices(batch, "text"):
            grams, _, borders = _gram_buckets(some.column("text"))
            for k, language in enumerate(some.column("language").to_pylist()):
                if language not in counts:
                    if len(counts) == AT_ONCE:
                        yield from held()
                    counts[language] = np.zeros(GRAM_BUCKETS + 1, np.int64)
                counts[language] += np.bincount(grams[borders[k]:borders[k + 1]], minlength=GRAM_BUCKETS + 1)
    yield from held()


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         language_col: str = "lang", sample_rows: int = 5_000) -> LanguageModel:
    """Fits trigram frequencies to a sample of rows that have a text and a language.

    About ``sample_rows`` rows of each language take part, chosen by a hash of their id, so
    the fit costs the same for any corpus with the same languages.  Every label that occurs
    is learned.  Without labelled rows, the model knows only the unknown language.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
        F.xxhash64(F.col(id_col)).alias("lot"), F.col(text_col).alias("text"), _language(language_col).alias("language"))
    sizes = {r["language"]: r["count"] for r in
             labelled.where("language IS NOT NULL").groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel((UNKNOWN,), spark.createDataFrame([], "language int, bucket int, n long"))
    languages = tuple(sorted(sizes))
    lots = 1 << 30
    parts = spark.createDataFrame(
        [(name, k, int(lots * min(1.0, sample_rows / sizes[name]))) for k, name in enumerate(languages)],
        "language string, place int, part long")
    chosen = labelled.join(F.broadcast(parts), "language").where(F.pmod("lot", F.lit(lots)) < F.col("part"))
    counted = staged(chosen.select("text", F.col("place").alias("language"))
                     .mapInArrow(_count_grams, "language int, bucket int, n long")
                     .groupBy("language", "bucket").agg(F.sum("n").alias("n")))
    return LanguageModel(languages, counted)


def _language(column: str) -> Column:
    """The primary language of a tag such as ``en-GB``, in lower case; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(column)), "^([a-z]+)", 1), F.lit(""))


def page_evidence(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Adds ``text`` without markup, ``declared`` (the page's lang attribute), ``host``, ``site``
    (the host's last two labels) and ``suffix`` (its last) to raw web pages."""
    visible = F.regexp_replace(html_col, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return (pages.withColumns({"text": visible, "host": host, "declared": F.regexp_extract(
                html_col, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z-]+)", 1)})
            .withColumns({"site": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
                          "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1)}))


def _weigh(rows: DataFrame, table: Broadcast, first: int, final: bool) -> DataFrame:
    """Adds the table's languages, numbered from ``first``, to those that each text may be in.

    ``likely`` holds log-likelihoods; the ``final`` pass turns them into shares and drops the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = table.value
        for batch in batches:
            for some in slices(batch, "text"):
                grams, letter, borders = _gram_buckets(some.column("text"))
                fit, filled = np.zeros((len(some), frequency.shape[1])), np.diff(borders) > 0
                if filled.any():
                    for k in range(0, frequency.shape[1], AT_ONCE):
                        fit[filled, k:k + AT_ONCE] = np.add.reduceat(
                            frequency[:, k:k + AT_ONCE][grams], borders[:-1][filled], axis=0, dtype=np.float64)
                count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[borders])
                n = count(grams < GRAM_BUCKETS)
                fit *= (np.minimum(n, MOST_GRAMS) / np.maximum(n, 1))[:, None]
                row, language = np.nonzero((count(letter) > 0)[:, None] & (fit >= fit.max(axis=1, keepdims=True) - RULED_OUT))
                before = some.column("likely")
                known = before.flatten()
                value = np.concatenate([known.field("share"), fit[row, language]])
                language = np.concatenate([known.field("language"), language + first])
                row = np.concatenate([pc.list_parent_indices(before), row])
                best = np.full(len(some), -np.inf)
                np.maximum.at(best, row, value)
                stay = np.flatnonzero(value >= best[row] - RULED_OUT)
                stay = stay[np.argsort(row[stay], kind="stable")]
                row, language, value = row[stay], language[stay], value[stay]
                if final:
                    value = np.exp(value - best[row])
                    value /= np.bincount(row, value, len(some))[row]
                starts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(some)))])
                likely = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(language, pa.int32()), pa.array(value, pa.float64())], ["language", "share"]))
                kept = some.drop_columns(["likely", "text"] if final else ["likely"])
                yield pa.RecordBatch.from_arrays([*kept.columns, likely], [*kept.schema.names, "likely"])

    order = [c for c in rows.columns if c != "likely" and not (final and c == "text")]
    return rows.mapInArrow(run, rows.select(*order, "likely").schema)


def identify_languages(rows: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       declared_col: str | None = None, host_col: str | None = None,
                       site_col: str | None = None, suffix_col: str | None = None,
                       least_confidence: float = 0.5) -> DataFrame:
    """``id``, ``language``, ``confidence``, ``text_language`` and ``accepted`` of each row.

    The posterior multiplies the likelihood of the whole text, the language shares of the
    row's host, and what the declared language and the address suffix add to the overall
    shares.  Shares come from grouped sums of the text-only posteriors over all rows: a
    host's are smoothed by its site's, and those by the overall ones.  Columns not named, or
    null or empty in a row, are no evidence.  A row is accepted if it has a letter and its
    best language reaches ``least_confidence``; otherwise its language is ``und``.  Rows
    without a letter have confidence 0.  Repeated rows get a row each and count each time.

    A row holds only the languages that its text does not rule out, and a task the
    frequencies of IN_MEMORY languages, so memory does not grow with the model.
    """
    spark = rows.sparkSession
    ship_library(spark)
    languages = model.languages
    claim = lambda column: F.nullif(F.col(column).cast("string"), F.lit("")) if column else F.lit(None).cast("string")
    scored = rows.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), claim(host_col).alias("host"),
        claim(site_col).alias("site"), claim(suffix_col).alias("suffix"),
        (_language(declared_col) if declared_col else claim(None)).alias("declared"),
        F.array().cast("array<struct<language: int, share: double>>").alias("likely"))
    for first in range(0, len(languages), IN_MEMORY):
        table = spark.sparkContext.broadcast(model.log_probabilities(first))
        scored = staged(_weigh(scored, table, first, final=first + IN_MEMORY >= len(languages)))
        table.destroy()

    total = dict(scored.select(F.inline("likely")).groupBy("language").agg(F.sum("share")).collect())
    usual = [total.get(k, 0.0) + 1.0 for k in range(len(languages))]
    usual = F.lit([n / sum(usual) for n in usual])
    found = scored.withColumn("likely", F.transform("likely", lambda x: F.struct(
        x.language.alias("language"), x.share.alias("share"), F.get(usual, x.language).alias("usual"))))
    given = [key for key, column in (("site", site_col), ("host", host_col), ("declared", declared_col),
                                     ("suffix", suffix_col)) if column]
    for key in given:
        sums = (scored.where(F.col(key).isNotNull()).select(key, F.inline("likely"))
                .groupBy(key, "language").agg(F.sum("share").alias("share")))
        found = found.join(staged(sums.groupBy(key).agg(  # one entry per language at most
            F.map_from_entries(F.collect_list(F.struct("language", "share"))).alias(f"{key}_shares"),
            F.sum("share").alias(f"{key}_rows"))), key, "left")

    def share(key: str, language: Column, wider: Column) -> Column:
        """A language's share among the rows with the same ``key``, smoothed towards ``wider``."""
        if key not in given:
            return wider
        seen = F.coalesce(F.try_element_at(f"{key}_shares", language), F.lit(0.0))
        return (seen + PRIOR_ROWS * wider) / (F.coalesce(f"{key}_rows", F.lit(0.0)) + PRIOR_ROWS)

    def posterior(x: Column) -> Column:
        place = share("host", x.language, share("site", x.language, x.usual))
        claims = share("declared", x.language, x.usual) / x.usual * share("suffix", x.language, x.usual) / x.usual
        return F.struct((x.share * place * claims).alias("weight"), (-x.language).alias("order"))

    found = found.withColumn("posterior", F.transform("likely", posterior)).withColumn("best", F.array_max("posterior"))
    confidence = F.col("best.weight") / F.aggregate("posterior", F.lit(0.0), lambda total, x: total + x.weight)
    by_text = F.array_max(F.transform("likely", lambda x: F.struct(x.share.alias("share"), (-x.language).alias("order"))))
    name = lambda order: F.get(F.lit(list(languages)), -order)
    found = found.select("id", F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
                         name(F.col("best.order")).alias("name"), name(by_text["order"]).alias("text_language"))
    accepted = F.coalesce((F.col("confidence") >= least_confidence) & (F.col("name") != UNKNOWN), F.lit(False))
    return found.select("id", F.when(accepted, F.col("name")).otherwise(UNKNOWN).alias("language"), "confidence",
                        "text_language", accepted.alias("accepted"))
