"""Table profiling: counts, distinct counts, column statistics, metric rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from carelake.functions.numeric import pct


def metric_rows(wide: DataFrame, metrics: Sequence[str], name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Turn a one-row table of named measures into (metric, value) rows."""
    return wide.unpivot([], list(metrics), name_col, value_col)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and (for text) blank values of
    every column, computed by one aggregate over the table."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        aggs.append(F.count_distinct(c).alias(f"_dist{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c.rlike(r"^\s*$")).alias(f"_blank{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"_blank{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(f"_null{i}").cast("long").alias("n_null"),
            F.col(f"_dist{i}").cast("long").alias("n_distinct"),
            F.col(f"_blank{i}").cast("long").alias("n_blank"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(F.col("_rows").cast("long").alias("n_rows"), F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("_e.column_name").alias("column_name"),
        "n_rows",
        F.col("_e.n_null").alias("n_null"),
        F.col("_e.n_distinct").alias("n_distinct"),
        F.col("_e.n_blank").alias("n_blank"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: n, mean, sample stddev, min and max, as doubles,
    computed by one aggregate and unpivoted into one row per column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(f"`{name}`").cast("double")
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.avg(c).alias(f"_mean{i}"),
            F.stddev_samp(c).alias(f"_sd{i}"),
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("n"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("stddev"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
        )
        for i, name in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
