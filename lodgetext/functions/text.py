"""Column expressions for cleaning and describing free text.

Everything here is a ``Column -> Column`` function built from Spark SQL built-ins, so it runs
inside whole-stage code generation on the executors and never calls into Python per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgetext.taxonomy import (
    BED_WORDS,
    IGNORE_TERMS,
    NONREFUNDABLE_PHRASES,
    PROFILE_KEYWORDS,
    SPANISH_MARKERS,
    UNKNOWN_KEYWORD,
)

# Characters that are neither Unicode letters, Unicode numbers nor '_' (Python's ``\W``).
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# A word token of the text classifiers: a run of two or more word characters.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"
# Unicode white space as Python's str.isspace() understands it.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


@functools.lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """Translate table that removes nonspacing marks from composed letters and numbers.

    Built from the Unicode database: every letter or number whose canonical decomposition,
    with its nonspacing marks (category Mn) removed, is a single different character.  Only
    letters and numbers need entries, because normalisation has already turned every other
    character into a space.  Decompositions into several base characters (Hangul syllables)
    cannot be expressed as a one-to-one translation; see ``decompose_hangul``.
    """
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if not unicodedata.category(ch)[0] in "LN":
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def text_or_empty(col: Column | str) -> Column:
    """The text, with null counted as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def normalize(col: Column | str) -> Column:
    """Matching form of a text: upper-cased, non-word runs to one space, trimmed, unaccented.

    Upper-casing uses full case mapping (so 'ß' becomes 'SS').  Accents are removed last, so
    an already decomposed accent has become a space by then while a composed 'Ó' becomes 'O'.
    A null text gives ''.
    """
    src, dst = accent_fold_table()
    upper = F.upper(text_or_empty(col))
    spaced = F.regexp_replace(upper, NON_WORD_RUN, " ")
    return F.translate(F.trim(spaced), src, dst)


def decompose_hangul(text: Column) -> Column:
    """Korean syllables as their letters, as canonical decomposition has them.

    ``normalize`` leaves syllables whole: no keyword has any, and one-to-one translation, which
    keeps the rules in generated code, cannot split them.  Other texts pass unchanged.
    """
    leads, vowels, tails = ("".join(map(chr, range(a, b))) for a, b in ((0x1100, 0x1113), (0x1161, 0x1176), (0x11A8, 0x11C3)))

    def letters(piece: Column) -> Column:
        index = F.ascii(piece) - 0xAC00
        pick = lambda column, at: F.substring(F.lit(column), at.cast("int"), F.lit(1))
        tail = F.when(index % 28 > 0, pick(tails, index % 28)).otherwise("")
        split = F.concat(pick(leads, F.floor(index / 588) + 1), pick(vowels, F.floor(index % 588 / 28) + 1), tail)
        return F.when(piece.between("\uac00", "\ud7a3") & (F.char_length(piece) == 1), split).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit("([\uac00-\ud7a3]|[^\uac00-\ud7a3]+)"), 1)
    return F.when(text.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(pieces, letters), "")).otherwise(text)


def match_text(col: Column | str) -> Column:
    """Normalised text by which equal texts are found, however their Korean is composed."""
    return decompose_hangul(normalize(col))


def utc_month(time: Column | str) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def clean_text(col: Column | str) -> Column:
    """Light cleaning before embedding: outer white space stripped, then lower-cased."""
    stripped = F.regexp_replace(
        text_or_empty(col), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )
    return F.lower(stripped)


def strip_terms(norm: Column, terms: tuple[str, ...] = IGNORE_TERMS) -> Column:
    """Delete each term as a plain substring, one term after another, without re-spacing."""
    out = norm
    for term in terms:
        out = F.replace(out, F.lit(term), F.lit(""))
    return out


def word_count(norm: Column) -> Column:
    """Number of space-separated words of a normalised text (0 for '')."""
    return F.regexp_count(norm, F.lit(r"\S+")).cast("int")


def contains_any(text: Column, needles: tuple[str, ...]) -> Column:
    """True when any needle is a substring of the text."""
    return functools.reduce(lambda a, b: a | b, [text.contains(n) for n in needles])


def bed_flag(norm: Column) -> Column:
    """1 if the normalised text names a bed type anywhere (NONSMOKING counts), else 0."""
    return contains_any(norm, BED_WORDS).cast("int")


def rate_flag(norm: Column) -> Column:
    """1 if the normalised text marks a non-refundable rate, else 0."""
    return contains_any(norm, NONREFUNDABLE_PHRASES).cast("int")


def language_guess(col: Column | str) -> Column:
    """'Spanish' if the lower-cased raw text holds a Spanish marker word, else 'English'."""
    lowered = F.lower(text_or_empty(col))
    return F.when(contains_any(lowered, SPANISH_MARKERS), F.lit("Spanish")).otherwise(
        F.lit("English")
    )


def profile_keywords(col: Column | str) -> Column:
    """Room-type words found in the upper-cased raw text, in list order; else ['UNKNOWN']."""
    upper = F.upper(text_or_empty(col))
    found = F.array_compact(
        F.array(*[F.when(upper.contains(k), F.lit(k)) for k in PROFILE_KEYWORDS])
    )
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(UNKNOWN_KEYWORD)))


def bed_pattern(col: Column | str) -> Column:
    """True if the upper-cased raw text has a bed word directly followed by white space."""
    upper = F.upper(text_or_empty(col))
    return upper.rlike("(" + "|".join(BED_WORDS) + ")" + WHITESPACE_CLASS)


def rate_pattern(col: Column | str) -> Column:
    """True if the upper-cased raw text holds a non-refundable phrase."""
    return contains_any(F.upper(text_or_empty(col)), NONREFUNDABLE_PHRASES)


def char_length(col: Column | str) -> Column:
    """Characters (code points) of the raw text; 0 for null."""
    return F.char_length(text_or_empty(col)).cast("int")
