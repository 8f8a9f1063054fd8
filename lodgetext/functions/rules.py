"""Keyword rule labelling as column expressions.

A rule set scores every category of a taxonomy by the keywords found in a text and picks the
best one.  The scores are an ``array<int>`` column with one element per category, so the
winner is an array arg-max: the first position holding the maximum is the lowest id, which
is exactly the tie order of the taxonomy.  All of it compiles into generated code; a labelled
row never leaves the JVM.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgetext.functions.text import normalize, strip_terms
from lodgetext.taxonomy import IGNORE_TERMS, ROOMS, Taxonomy


def _sum(cols: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a + b, cols)


def keyword_scores(text: Column, taxonomy: Taxonomy = ROOMS) -> Column:
    """One point per keyword present anywhere in ``text``, summed per category."""
    return F.array(
        *[_sum([text.contains(k).cast("int") for k in kws]) for kws in taxonomy.keywords]
    )


def weighted_scores(norm: Column, taxonomy: Taxonomy = ROOMS) -> Column:
    """Two points for a whole-word keyword, one for a substring only, plus priority boosts."""
    padded = F.concat(F.lit(" "), norm, F.lit(" "))
    raw = [
        _sum(
            [
                F.when(padded.contains(f" {k} "), F.lit(2))
                .when(norm.contains(k), F.lit(1))
                .otherwise(F.lit(0))
                for k in kws
            ]
        )
        for kws in taxonomy.keywords
    ]
    boosted = list(raw)
    for target, partner in taxonomy.boosts:
        boosted[target] = raw[target] + ((raw[target] > 0) & (raw[partner] > 0)).cast("int")
    return F.array(*boosted)


def best_category(scores: Column, taxonomy: Taxonomy = ROOMS) -> Column:
    """Arg-max of a score array; ties go to the lower id and all-zero scores to the default."""
    top = F.array_max(scores)
    return (
        F.when(top > 0, (F.array_position(scores, top) - 1).cast("int"))
        .otherwise(F.lit(taxonomy.default_id))
        .cast("int")
    )


def category_name(category_id: Column, taxonomy: Taxonomy = ROOMS) -> Column:
    """Name of a category id; null for an id outside the taxonomy."""
    names = F.array(*[F.lit(c) for c in taxonomy.categories])
    return F.when(
        (category_id >= 0) & (category_id < taxonomy.size), F.element_at(names, category_id + 1)
    )


def category_id_of(name: Column, taxonomy: Taxonomy = ROOMS) -> Column:
    """Id of an exact category name; null for any other text."""
    names = F.array(*[F.lit(c) for c in taxonomy.categories])
    pos = F.array_position(names, name)
    return F.when(pos > 0, (pos - 1).cast("int"))


def rule_scores(text: Column | str, taxonomy: Taxonomy = ROOMS,
                ignore_terms: tuple[str, ...] = IGNORE_TERMS) -> Column:
    """Scores of the standard rules: normalise, delete the ignore terms, count keywords."""
    return keyword_scores(strip_terms(normalize(text), ignore_terms), taxonomy)


def rule_category(text: Column | str, taxonomy: Taxonomy = ROOMS,
                  ignore_terms: tuple[str, ...] = IGNORE_TERMS) -> Column:
    """Category id given by the standard rules."""
    return best_category(rule_scores(text, taxonomy, ignore_terms), taxonomy)


def weighted_category(text: Column | str, taxonomy: Taxonomy = ROOMS) -> Column:
    """Category id given by the weighted rules (no deletion of ignore terms)."""
    return best_category(weighted_scores(normalize(text), taxonomy), taxonomy)


def category_flags(norm: Column, taxonomy: Taxonomy = ROOMS) -> list[Column]:
    """One 0/1 flag per category: any of its keywords is a substring of the normalised text."""
    out = []
    for name, kws in zip(taxonomy.flag_names(), taxonomy.keywords):
        hit = functools.reduce(lambda a, b: a | b, [norm.contains(k) for k in kws])
        out.append(hit.cast("int").alias(name))
    return out
