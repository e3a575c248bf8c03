"""Code, name and identity cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake import rules


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_code(col: Column | str, strip: str = rules.CODE_STRIP_PATTERN) -> Column:
    """Upper-case a code and remove every character matching ``strip``.

    Nothing else changes: no trimming, so ' E11.9' becomes ' E119'.
    Applying it twice gives the same result as once.
    """
    return F.regexp_replace(F.upper(_c(col)), strip, "")


def canonicalize(col: Column | str, patterns: Sequence[tuple[str, str]] = rules.DRUG_PATTERNS) -> Column:
    """Map a name to the canonical name of the first pattern found in its
    upper-cased form; names matching nothing are returned unchanged."""
    c = _c(col)
    upper = F.upper(c)
    expr = None
    for pattern, name in patterns:
        cond = upper.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return c if expr is None else expr.otherwise(c)


def alias_lookup(col: Column | str, aliases: Mapping[str, str] = rules.DRUG_ALIASES) -> Column:
    """Canonical name of the whole upper-cased text, NULL when not listed."""
    pairs = []
    for key, value in aliases.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), F.upper(_c(col)))


def fingerprint(first: Column | str, last: Column | str, birth_date: Column | str) -> Column:
    """Identity match key ``FIRST|LAST|yyyy-MM-dd``; NULL parts are skipped
    and nothing is trimmed."""
    return F.concat_ws(
        rules.FINGERPRINT_SEPARATOR,
        F.upper(_c(first)),
        F.upper(_c(last)),
        F.date_format(_c(birth_date), rules.ISO_DATE_FORMAT),
    )
