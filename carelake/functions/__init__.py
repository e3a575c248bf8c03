"""Column builders: every function returns a built-in Spark expression, so
they stay inside whole-stage code generation."""

from carelake.functions.dates import (
    classify_date_format,
    parse_birth_date,
    parse_date,
    parse_date_multi,
)
from carelake.functions.numeric import pct, round_half_up, safe_ratio, sum_flags
from carelake.functions.text import alias_lookup, canonicalize, fingerprint, normalize_code

__all__ = [
    "alias_lookup",
    "canonicalize",
    "classify_date_format",
    "fingerprint",
    "normalize_code",
    "parse_birth_date",
    "parse_date",
    "parse_date_multi",
    "pct",
    "round_half_up",
    "safe_ratio",
    "sum_flags",
]
