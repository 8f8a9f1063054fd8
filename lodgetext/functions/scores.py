"""Column expressions that turn class scores into a category and a confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round4(x: Column) -> Column:
    """Round to four decimals on the exact binary value, ties to even.

    Spark's ``round`` and ``bround`` round the shortest decimal form of a double, so a stored
    0.59995 (really 0.5999499999...) would become 0.6.  ``format_number`` rounds the exact
    value half-to-even, which is the rounding the confidence threshold is defined on.
    """
    return F.when(x.isNotNull(), F.regexp_replace(F.format_number(x, 4), ",", "").cast("double"))


def present(arr: Column) -> Column:
    """True for a non-null, non-empty array."""
    return arr.isNotNull() & (F.size(arr) > 0)


def array_top(arr: Column) -> Column:
    """Largest non-null element of an array (null if there is none)."""
    return F.array_max(F.filter(arr, lambda v: v.isNotNull()))


def array_argmax(arr: Column) -> Column:
    """0-based position of the largest non-null element, the lowest position on ties."""
    top = array_top(arr)
    return F.when(top.isNotNull(), (F.array_position(arr, top) - 1).cast("int"))


def sigmoid(x: Column) -> Column:
    """Logistic function 1 / (1 + e^-x)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
