"""Per-entity aggregate expressions and the left joins that attach them.

Each helper returns aggregate Columns, so one table needs a single
``groupBy().agg()`` (one shuffle, combined map-side) however many features
it yields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import round_half_up


def count_rows(out: str) -> Column:
    return F.count(F.lit(1)).cast("long").alias(out)


def pattern_flags(col: str, patterns: Sequence[tuple[str, str]]) -> list[Column]:
    """Per group, 1 if any value contains a match of the regular expression."""
    return [
        F.max(F.when(F.col(col).rlike(p), F.lit(1)).otherwise(F.lit(0))).cast("int").alias(name)
        for name, p in patterns
    ]


def equality_flags(col: str, values: Sequence[tuple[str, str]]) -> list[Column]:
    """Per group, 1 if any value equals the given text exactly."""
    return [
        F.max(F.when(F.col(col) == F.lit(v), F.lit(1)).otherwise(F.lit(0))).cast("int").alias(name)
        for name, v in values
    ]


def code_set(col: str, out: str) -> Column:
    """Distinct non-NULL values, sorted by their bytes."""
    return F.sort_array(F.collect_set(F.col(col))).alias(out)


EXACT_MEAN_TYPE = "decimal(38,10)"


def conditional_means(
    category: str, value: str, outputs: Sequence[tuple[str, str]], scale: int | None = 2, exact: bool = True
) -> list[Column]:
    """One mean of ``value`` per listed category (exact, case-sensitive).

    With ``exact`` the mean is taken over the values as decimals with ten
    fractional digits, so the half-up rounding that follows does not depend
    on the order in which partial sums were combined.  Groups that hold a value
    beyond that type (from 1e28 on, or not finite) get the plain mean instead.
    """
    cols = []
    for name, cat in outputs:
        plain = F.when(F.col(category) == F.lit(cat), F.col(value))
        rounded = lambda mean: (round_half_up(mean, scale) if scale is not None else mean).cast("double")
        out = rounded(F.avg(plain))
        if exact:
            exact_value = plain.try_cast(EXACT_MEAN_TYPE)
            fits = F.count(exact_value) == F.count(plain)
            out = F.when(fits, rounded(F.avg(exact_value))).otherwise(out)
        cols.append(out.alias(name))
    return cols


def attach_features(
    base: DataFrame,
    tables: Sequence[DataFrame],
    base_key: str,
    key: str,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join per-entity feature tables (one row per ``key``) onto ``base``.

    The right sides are aggregated, so the base keeps its row count.  All
    joins share one key, so the base is shuffled once and every feature
    table keeps the hash partitioning its aggregate produced.  With ``tasks``,
    all sides are dealt to so many tasks instead, which a large base needs.
    """
    out = base.repartition(tasks, base_key) if tasks else base
    for t in tables:
        right = t.withColumnRenamed(key, "_fk")
        if tasks:
            # Small files can hold many patients, so no table is sent whole to every task.
            right = right.repartition(tasks, "_fk").hint("merge")
        out = out.join(right, out[base_key] == right["_fk"], "left").drop("_fk")
    return out
