"""Per-group quartiles, interquartile fences and outlier flags.

Exact quartiles follow the discrete definition: the ceil(p*n)-th smallest of
a group's n non-NULL values.  They are computed without holding a group in
one task: values are first counted per (group, value), a global running
count in (group, value) order is taken (see ``ordering``), and the quartile
is the smallest value whose running count within its group reaches
ceil(p*n).  The approximate method uses Spark's ``percentile_approx``
sketch, whose memory per group is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import rules
from carelake.operators.ordering import Materialize, global_running_sum

DEFAULT_ACCURACY = 100_000  # relative rank error 1e-5 for percentile_approx


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    materialize: Materialize,
) -> DataFrame:
    """Per group (NULL is one group): ``n_values`` and the ceil(p*n)-th
    smallest non-NULL value for each p, NULL when the group has no values."""
    # NULL values weigh nothing, but keep a group without values in the result.
    counted = df.groupBy(group_col, value_col).agg(F.count(value_col).alias("_cnt"))
    ranked = global_running_sum(counted, [group_col, value_col], "_cnt", "_cum", materialize)
    stats = ranked.groupBy(group_col).agg(
        F.sum("_cnt").alias("_n"),
        F.min(F.col("_cum") - F.col("_cnt")).alias("_start"),
    )
    # Stored, so that its size is known and the planner can broadcast it.
    stats = materialize(stats.withColumnRenamed(group_col, "_g"), "group-sizes")
    joined = ranked.join(stats, F.col(group_col).eqNullSafe(F.col("_g")))
    within = F.col("_cum") - F.col("_start")
    picks = [
        F.min(F.when(within >= F.ceil(F.lit(float(p)) * F.col("_n")), F.col(value_col))).alias(name)
        for p, name in zip(probs, names)
    ]
    return joined.groupBy(group_col).agg(F.max("_n").cast("long").alias("n_values"), *picks)


def approx_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: exact ``n_values`` and ``percentile_approx`` values, whose
    rank error is at most n / accuracy."""
    sketch = F.percentile_approx(F.col(value_col), [float(p) for p in probs], accuracy)
    agg = df.groupBy(group_col).agg(F.count(value_col).alias("n_values"), sketch.alias("_p"))
    return agg.select(
        group_col,
        F.col("n_values").cast("long").alias("n_values"),
        *[F.col("_p")[i].alias(name) for i, name in enumerate(names)],
    )


def quartiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    method: str = "exact",
    materialize: Materialize | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: n_values, q1, q3 by the exact or approximate method."""
    if method == "exact":
        if materialize is None:
            raise ValueError("the exact method needs a materialize function")
        return exact_percentiles(df, group_col, value_col, [0.25, 0.75], ["q1", "q3"], materialize)
    if method == "approx":
        return approx_percentiles(df, group_col, value_col, [0.25, 0.75], ["q1", "q3"], accuracy)
    raise ValueError(f"unknown quartile method: {method}")


def iqr_fences(quartile_table: DataFrame, k: float = rules.IQR_FENCE_FACTOR) -> DataFrame:
    """Add iqr, lower_fence and upper_fence to a quartile table."""
    iqr = F.col("q3") - F.col("q1")
    return quartile_table.withColumns(
        {
            "iqr": iqr,
            "lower_fence": F.col("q1") - F.lit(k) * iqr,
            "upper_fence": F.col("q3") + F.lit(k) * iqr,
        }
    )


def outside_fences(value: Column, lower: Column, upper: Column) -> Column:
    """1 when the value lies strictly outside the fences, else 0 (NULL gives 0)."""
    return F.when((value < lower) | (value > upper), F.lit(1)).otherwise(F.lit(0))


def flag_iqr_outliers(
    df: DataFrame,
    group_col: str,
    value_col: str,
    fences: DataFrame,
    out: str = "is_outlier",
) -> DataFrame:
    """Attach each row's group fences and flag values outside them.

    The fence table has one row per group.  Pass a stored one: its size is
    known when the join is planned, so a small table is broadcast and the
    rows stay where they are, instead of meeting by group in a few tasks.
    """
    f = fences.select(
        F.col(group_col).alias("_g"), F.col("lower_fence").alias("_lo"), F.col("upper_fence").alias("_hi")
    )
    return (
        df.join(f, F.col(group_col).eqNullSafe(F.col("_g")), "left")
        .withColumn(out, outside_fences(F.col(value_col), F.col("_lo"), F.col("_hi")))
        .drop("_g", "_lo", "_hi")
    )
