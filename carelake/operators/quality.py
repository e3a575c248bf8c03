"""Row-level quality labelling: rows are labelled, never dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first predicate that is true, else NULL.

    A predicate that evaluates to NULL does not fire, so a NULL age passes an
    age-range rule.
    """
    expr = None
    for label, predicate in rules:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    return F.lit(None).cast("string") if expr is None else expr.otherwise(F.lit(None).cast("string"))


def flag_rewritten(raw: Column | str, clean: Column | str, label: str) -> Column:
    """NULL when the cleaned value equals the raw one, else ``label``.

    A NULL on either side is not equal, so it is labelled too.
    """
    raw_c = F.col(raw) if isinstance(raw, str) else raw
    clean_c = F.col(clean) if isinstance(clean, str) else clean
    return F.when(raw_c == clean_c, F.lit(None).cast("string")).otherwise(F.lit(label))


def keep_valid(df: DataFrame, issue_col: str = "data_quality_issue", zero_flags: Sequence[str] = ()) -> DataFrame:
    """Rows without a quality issue (and with every flag in ``zero_flags`` at 0)."""
    cond = F.col(issue_col).isNull()
    for flag in zero_flags:
        cond = cond & (F.col(flag) == 0)
    return df.filter(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column (NaN is left alone)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
