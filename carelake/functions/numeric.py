"""Numeric helpers: flags, rates and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_c(col), scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """100 * numerator / denominator rounded half up; NULL on an empty denominator.

    Whole counts times 100 are exact, so the one division decides the midpoint."""
    return round_half_up(safe_ratio(_c(numerator) * F.lit(100), _c(denominator)), scale)


def sum_flags(*cols: Column | str) -> Column:
    """Add 0/1 flags across a row."""
    total = F.lit(0)
    for c in cols:
        total = total + _c(c)
    return total.cast("int")
