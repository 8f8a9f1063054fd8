"""Document fingerprints by winnowing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgetext.operators.numbering import number_rows
from lodgetext.llm.staging import staged

GRAM, WINDOW = 3, 5
_LAST = (1 << 31) - 1

# Characters of scripts without spaces between words: Thai to Burmese, Khmer, Chinese, Japanese, Yi.
_UNSPACED = (r"[\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uA000-\uA4CF\uF900-\uFAFF\uFF00-\uFFEF"
             r"\x{20000}-\x{3FFFF}]")
# A longer run without white space is no word; the second pattern matches its characters one by one.
_LONG_RUN = r"\S{33}"
_OF_LONG_RUN = rf"(?:\G(?!^)|(?={_LONG_RUN}))\S"


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the text's winnowed word grams, as packed integers in text order.

    Each run of GRAM words gets a 32-bit hash.  Of every WINDOW neighbouring grams the one
    with the least hash is chosen, the rightmost of equals.  Any GRAM + WINDOW - 1 words in
    a row that two texts share therefore give them a common gram.  ``gram_hashes`` and
    ``gram_positions`` unpack the integers.  Words are lower-case runs between white space;
    in scripts without spaces, and in runs of more than 32 characters, each character is one.
    A text with fewer than GRAM words is one gram, the empty text and null included.
    """
    # One column per step: a lambda must refer to columns, as it would compute any other
    # expression again for each element.
    plain, words, grams, least = f"_{name}_plain", f"_{name}_words", f"_{name}_grams", f"_{name}_least"
    at = lambda column, i: F.get(F.col(column), i)
    packed = lambda word, i: F.shiftleft(
        F.xxhash64(word, *(at(words, i + k) for k in range(1, GRAM))).bitwiseAND(F.lit((1 << 32) - 1)), 31
    ).bitwiseOR(F.lit(_LAST) - i)
    head = lambda column, width: F.slice(column, 1, F.greatest(F.size(column) - (width - 1), F.lit(1)))
    return (rows
            .withColumn(plain, F.lower(F.coalesce(text, F.lit(""))))
            .withColumn(plain, F.when(F.octet_length(plain) == F.char_length(plain), F.col(plain))
                        .otherwise(F.regexp_replace(plain, _UNSPACED, " $0 ")))
            .withColumn(plain, F.when(F.col(plain).rlike(_LONG_RUN), F.regexp_replace(plain, _OF_LONG_RUN, "$0 "))
                        .otherwise(F.col(plain)))
            .withColumn(words, F.split(F.trim(plain), r"\s+"))
            .withColumn(grams, head(F.transform(words, packed), GRAM))
            .withColumn(least, F.transform(grams, lambda x, i: F.least(
                x, *(at(grams, i + k) for k in range(1, WINDOW)))))
            .withColumn(name, F.array_distinct(head(least, WINDOW)))
            .drop(plain, words, grams, least))


def gram_hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint's grams, as signed 32-bit integers."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(F.shiftleft(x, 1), 32).cast("int")))


def gram_positions(fingerprint: str) -> Column:
    """The number of the first word of each chosen gram, from 0."""
    return F.transform(fingerprint, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST)))


def likeness(left: str, right: str) -> Column:
    """Shared hashes as a part of all distinct hashes of two hash arrays, from 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def next_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id`` and ``next_id``: the id after it in ascending order, the first one after the last."""
    numbered = staged(number_rows(docs.select(F.col(id_col).alias("id")), "id", name="n"))
    count = numbered.count()
    following = numbered.select(F.col("id").alias("next_id"), F.pmod(F.col("n") - 1, F.lit(max(count, 1))).alias("n"))
    return numbered.join(following, "n").select("id", "next_id")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints every text and an edited version of it, to see how far edits move them.

    In the edited text the last half of the characters gives way to the first as many of the
    next document by id.  One row per document with a unique ``id``: ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness
    to the edited text and to the next document.  Null counts as the empty text.  Rows
    without an id are left out, as they have no next document.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = rows.select("id", F.char_length("text").alias("n_chars"))
    following = next_ids(rows, "id")
    wanted = staged(sizes.join(following, "id").select(
        F.col("id").alias("for_id"), F.col("next_id").alias("id"), F.floor(F.col("n_chars") / 2).alias("half")))

    # Each document sends its first characters and its hashes to the one before it.
    sent = with_fingerprint(rows.join(wanted, "id"), "text", "next").select(
        F.col("for_id").alias("id"), "half", F.substr("text", F.lit(1), F.col("half").cast("int")).alias("start"),
        gram_hashes("next").alias("next_hashes"))
    both = rows.join(sent, "id").withColumn("n_chars", F.char_length("text").cast("long"))
    both = both.withColumn("edited", F.concat(
        F.substr("text", F.lit(1), (F.col("n_chars") - F.col("half")).cast("int")), "start")).drop("start")
    both = with_fingerprint(with_fingerprint(both, "text", "fingerprint").drop("text"), "edited", "edited_fingerprint")
    both = both.withColumns({"hashes": gram_hashes("fingerprint"), "edited_hashes": gram_hashes("edited_fingerprint")})
    return both.select("id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                       likeness("hashes", "edited_hashes").alias("near_edited"),
                       likeness("hashes", "next_hashes").alias("near_next"))
