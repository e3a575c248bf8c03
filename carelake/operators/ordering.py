"""Global running totals and dense numbering without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark's global sort,
each row gets its partition and position, the small table of per-partition
totals (one row per partition, so its size is bounded by the partition
count) is turned into offsets, and each row adds its partition's offset to
its running total inside the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.spread import tasks_for

Materialize = Callable[[DataFrame, str], DataFrame]

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_running_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column | str,
    out: str,
    materialize: Materialize,
    sum_type: str = "long",
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to and including
    this one in ``order_by`` order (order keys should be unique).

    The rows are stored before the sort, so that their number sets how many
    tasks share it.  The sorted, numbered rows are materialised once, because a
    range partitioning is sampled and could differ between two evaluations.
    """
    weight_c = F.col(weight) if isinstance(weight, str) else weight
    weighed = materialize(df.withColumn("_w", weight_c.cast(sum_type)), "unsorted")
    tasks = tasks_for(weighed.count())
    dealt = weighed.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
    numbered = dealt.withColumn("_rid", F.monotonically_increasing_id())
    numbered = materialize(numbered, "sorted").withColumn("_part", F.shiftrightunsigned("_rid", _ROW_BITS))
    totals = numbered.groupBy("_part").agg(F.sum("_w").alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).cast(sum_type).alias("_off"))
    inside = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        numbered.repartition(tasks, "_part")
        .withColumn("_local", F.sum("_w").over(inside))
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast(sum_type))
        .drop("_w", "_rid", "_part", "_off", "_local")
    )


def dense_numbering(
    df: DataFrame,
    col: str,
    out: str,
    materialize: Materialize,
) -> DataFrame:
    """Number the distinct values of ``col`` 1..N in ascending order.

    ``df`` must already hold one row per value.  Equal to
    ``dense_rank().over(Window.orderBy(col))`` without the single task.
    """
    return global_running_sum(df, [col], F.lit(1), out, materialize).withColumn(out, F.col(out).cast("int"))


def number_within(
    df: DataFrame, key: str, order_by: Sequence[Column | str], out: str, materialize: Materialize, tasks: int | None = None
) -> DataFrame:
    """Number the rows of each ``key`` from 1 in ``order_by`` order.

    Equal to ``row_number()`` over the key, but a key with a large share of all
    rows is spread over many tasks: the rows are sorted by key and order over
    all partitions, numbered inside each, and a key that goes on in another
    partition starts there with the number of its rows before it.  ``tasks`` sets
    the number of partitions (the session's, if None).
    """
    dealt = df.repartitionByRange(*([tasks] if tasks else []), key, *order_by)
    placed = dealt.sortWithinPartitions(key, *order_by).withColumn("_rid", F.monotonically_increasing_id())
    placed = materialize(placed, "sorted").withColumn("_part", F.shiftrightunsigned("_rid", _ROW_BITS))
    runs = placed.groupBy("_part", key).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
    return placed.join(runs.select("_part", key, "_before"), ["_part", key]).select(
        *df.columns, (F.col("_rid") + F.col("_before")).cast("long").alias(out)
    )
