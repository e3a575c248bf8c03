"""Change history of keyed records: consecutive-message diffs and
slowly-changing (type 2) version intervals.

Exact repeated messages are removed first with an aggregate, which combines
map-side, so resends of one record cost nothing in the ordered step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_changes(
    df: DataFrame,
    key: str,
    order_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """One row per key, consecutive message pair and column whose value
    differs (NULL equals NULL), with old and new values as text."""
    msgs = df.distinct()
    w = Window.partitionBy(key).orderBy(F.col(order_col), *[F.col(c) for c in msgs.columns if c not in (key, order_col)])
    prev = msgs.select(
        key,
        F.lag(order_col).over(w).alias("old_received_at"),
        F.col(order_col).alias("new_received_at"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in columns],
        *[F.col(c).alias(f"_new_{c}") for c in columns],
        F.row_number().over(w).alias("_seq"),
    ).filter(F.col("_seq") > 1)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_old_{c}").cast("string").alias("old_value"),
            F.col(f"_new_{c}").cast("string").alias("new_value"),
            (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("_diff"),
        )
        for c in columns
    ]
    exploded = prev.select(key, "old_received_at", "new_received_at", F.explode(F.array(*entries)).alias("_e"))
    return exploded.filter(F.col("_e._diff")).select(
        key,
        F.col("_e.column_name").alias("column_name"),
        "old_received_at",
        "new_received_at",
        F.col("_e.old_value").alias("old_value"),
        F.col("_e.new_value").alias("new_value"),
        F.when(F.col("_e.old_value").isNull(), F.lit("filled"))
        .when(F.col("_e.new_value").isNull(), F.lit("cleared"))
        .otherwise(F.lit("changed"))
        .alias("change_kind"),
    )


def version_intervals(
    df: DataFrame,
    key: str,
    order_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Type-2 history: a message opens a version when any of ``columns``
    differs from the previous message of its key (NULL equals NULL).  Each
    version carries valid_from, valid_to (next version's start, NULL for the
    last) and is_current."""
    cols = list(columns)
    msgs = df.select(*dict.fromkeys([key, *cols, order_col])).distinct()
    w = Window.partitionBy(key).orderBy(F.col(order_col), *[F.col(c) for c in cols if c != key])
    same = F.lit(True)
    for c in cols:
        if c == key:
            continue
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = msgs.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    versions = opened.filter(F.col("_first") | ~F.col("_same")).drop("_first", "_same")
    vw = Window.partitionBy(key).orderBy(F.col(order_col), *[F.col(c) for c in cols if c != key])
    return versions.select(
        *cols,
        F.col(order_col).alias("valid_from"),
        F.lead(order_col).over(vw).alias("valid_to"),
    ).withColumn("is_current", F.when(F.col("valid_to").isNull(), F.lit(1)).otherwise(F.lit(0)))
