"""Latest (or earliest) message per record key.

The first row by ``row_number`` of each key does it.  Spark keeps only the first
row per key in each task before the shuffle, so a key holding a large share of
all rows collapses there, each row is shuffled once and as it is, and columns that
later steps never read are pruned from the scan.  Of rows tied on the key and
``order_col`` any one is kept, which is right when they are copies of one another.

With ``tie_break="columns"`` ties are instead broken by the remaining
columns (greatest wins, NULL lowest) through ``max(struct(order_col, *rest))``:
fully deterministic, but every column is read.  Use it for feeds whose repeated keys
may carry different content at the same arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick_by_columns(df: DataFrame, keys: list[str], order_col: str, newest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in rest])
    best = F.max(packed) if newest else F.min(packed)
    return (
        df.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in [order_col, *rest]])
        .select(*df.columns)
    )


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, newest: bool, tie_break: str = "any", then_by: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    if tie_break == "columns":
        return _pick_by_columns(df, keys, order_col, newest)
    if tie_break != "any":
        raise ValueError("tie_break must be 'any' or 'columns'")
    # A row without a time loses to any other.
    by = F.desc_nulls_last if newest else F.asc_nulls_last
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[by(c) for c in (order_col, *then_by)]))
    return df.withColumn("_place", place).filter(F.col("_place") == 1).select(*df.columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "received_at", tie_break: str = "any", then_by: Sequence[str] = ()
) -> DataFrame:
    """Keep, per key, one row with the greatest ``order_col`` (of those, the greatest ``then_by``)."""
    return _pick(df, keys, order_col, True, tie_break, then_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "received_at", tie_break: str = "any", then_by: Sequence[str] = ()
) -> DataFrame:
    """Keep, per key, one row with the smallest ``order_col`` (of those, the smallest ``then_by``)."""
    return _pick(df, keys, order_col, False, tie_break, then_by)
