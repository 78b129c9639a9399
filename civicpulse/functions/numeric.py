"""Numeric columns: shares, rounding and list statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_even(x: Column) -> Column:
    """Round to two decimals as ``rint(x * 100) / 100`` (ties to even on x * 100)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in floating point; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def percent_2dp(part: Column, whole: Column) -> Column:
    """:func:`percent` rounded to two decimals, ties to even."""
    return round2_even(percent(part, whole))


def array_mean(arr: Column) -> Column:
    """Mean of the non-null elements of a numeric list; null for a null or empty list."""
    present = F.filter(arr, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.array_size(present).cast("double"))


def sum_or_zero(c: Column) -> Column:
    """``sum`` that skips nulls and gives 0 instead of null for an empty group."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def int_text(c: Column) -> Column:
    """Integer text (optional sign, digits) as bigint; null otherwise."""
    return F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(c).try_cast("bigint"))
