"""Null-safe numeric expressions.

Spark in ANSI mode throws on division by zero and orders NaN above every
number, so missing values are kept as SQL NULL: NaN and infinities become
NULL on entry and every ratio goes through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """NaN, +inf and -inf become NULL; other values pass."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def flag(cond: Column) -> Column:
    """A 0/1 byte from a condition; NULL counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("byte")
