"""Distance between the distributions of a baseline and of later groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ordering import Materialize, global_running_sum

COUNT_TYPE = "decimal(38,0)"  # holds products of two row counts


def ks_distances(df: DataFrame, group: str, baseline: str, columns: Sequence[str], materialize: Materialize) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of each column in each group.

    Rows whose ``group`` equals ``baseline`` are the first sample.  Per value, the
    baseline's count weighs as many as the group has values and the group's
    count, negative, as many as the baseline has.  The running sum of these
    whole numbers is the gap between both distribution functions, exact and
    back at zero after each group's last value; so one running sum over all groups does.
    """
    long = df.unpivot([group], [F.col(c).cast("double").alias(c) for c in columns], "feature", "value")
    counts = materialize(long.groupBy("feature", group, "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    totals = counts.groupBy("feature", group).agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_group"))
    is_base = F.col(group) == baseline
    base = totals.filter(is_base).select("feature", F.col("n_group").alias("n_base"))
    sizes = totals.filter(~is_base).join(base, "feature", "left").withColumn("n_baseline", F.coalesce("n_base", F.lit(0))).drop("n_base")

    counts = counts.filter(F.col("value").isNotNull())
    big = lambda c: F.col(c).cast("decimal(19,0)")
    ups = counts.filter(is_base).drop(group).join(sizes, "feature").select("feature", group, "value", (big("n") * big("n_group")).alias("w"))
    downs = counts.filter(~is_base).join(sizes, ["feature", group]).select("feature", group, "value", (-big("n") * big("n_baseline")).alias("w"))
    steps = ups.unionByName(downs).groupBy("feature", group, "value").agg(F.sum("w").cast(COUNT_TYPE).alias("w"))
    gaps = global_running_sum(steps, ["feature", group, "value"], "w", "gap", materialize, COUNT_TYPE)
    widest = gaps.groupBy("feature", group).agg(F.max(F.abs("gap")).cast("double").alias("widest"))
    both = F.col("n_baseline").cast("double") * F.col("n_group").cast("double")
    return sizes.join(widest, ["feature", group], "left").select(
        "feature", group, "n_baseline", "n_group", F.when(both > 0, F.col("widest") / both).alias("ks_distance")
    )
