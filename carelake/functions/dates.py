"""Date parsing that turns bad text into NULL instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake import rules


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, fmt: str = rules.ISO_DATE_FORMAT, shape: str | None = None) -> Column:
    """Parse text as a date; NULL when it does not match or is impossible.

    ``shape`` is an optional regular expression the whole text must match
    first, so padded or over-long text never parses leniently.
    """
    c = _c(col)
    if shape is None and fmt == rules.ISO_DATE_FORMAT:
        shape = rules.ISO_DATE_SHAPE
    parsed = F.try_to_date(c, fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def parse_date_multi(
    col: Column | str,
    guarded_formats: Sequence[tuple[str, str]],
    fallback: str,
    fallback_shape: str | None = None,
) -> Column:
    """Pick a date format by the shape of the text, else use ``fallback``."""
    c = _c(col)
    expr = None
    for shape, fmt in guarded_formats:
        parsed = F.try_to_date(c, fmt)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    fallback_col = parse_date(c, fallback, fallback_shape)
    return fallback_col if expr is None else expr.otherwise(fallback_col)


def parse_birth_date(col: Column | str) -> Column:
    """Birth dates: ``MM/dd/yyyy`` when the text has that shape, else ISO."""
    return parse_date_multi(
        col,
        [(rules.US_DATE_SHAPE, rules.US_DATE_FORMAT)],
        rules.ISO_DATE_FORMAT,
        rules.ISO_DATE_SHAPE,
    )


def classify_date_format(col: Column | str) -> Column:
    """'iso', 'us', 'null' or 'invalid' for a raw date text."""
    c = _c(col)
    iso = F.when(c.rlike(rules.ISO_DATE_SHAPE), F.try_to_date(c, rules.ISO_DATE_FORMAT))
    us = F.when(c.rlike(rules.US_DATE_SHAPE), F.try_to_date(c, rules.US_DATE_FORMAT))
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(iso.isNotNull(), F.lit("iso"))
        .when(us.isNotNull(), F.lit("us"))
        .otherwise(F.lit("invalid"))
    )
