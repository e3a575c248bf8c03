"""Bronze layer: raw feeds stored unchanged with load metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.sources.feeds import read_feed
from carelake.sources.tables import table_merge_schema, table_scan

RAW_LOAD_MARKER = "raw_load"


def ingest_metadata(df: DataFrame, ctx: RunContext, marker: str | None = None) -> DataFrame:
    """Append ``ingest_date`` (the load's run time, equal in every row) and,
    when given, the literal ``data_quality_check`` marker."""
    out = df.withColumn("ingest_date", ctx.run_time_col())
    if marker is not None:
        out = out.withColumn("data_quality_check", F.lit(marker))
    return out


def bronze_frame(spark: SparkSession, feed_dir: str, name: str, ctx: RunContext, fmt: str = "parquet") -> DataFrame:
    """A feed under its declared schema with its bronze metadata columns."""
    marker = RAW_LOAD_MARKER if name == "patients" else None
    return ingest_metadata(read_feed(spark, feed_dir, name, fmt), ctx, marker)


def bronze_ingest(
    spark: SparkSession,
    feed_dir: str,
    name: str,
    ctx: RunContext,
    table_path: str | None = None,
    fmt: str = "parquet",
    table_format: str = "parquet",
) -> tuple[DataFrame, dict]:
    """Load one feed into its bronze table, replacing the stored rows while
    keeping the union of stored and new columns.  Returns the stored table
    and the row count observed while writing."""
    path = table_path or ctx.path("bronze", name)
    metrics = table_merge_schema(spark, bronze_frame(spark, feed_dir, name, ctx, fmt), path, table_format, label=f"bronze/{name}")
    return table_scan(spark, path, table_format), metrics
