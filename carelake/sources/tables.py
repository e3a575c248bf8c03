"""Layer tables: replace, replace-with-merged-schema and read.

The format is a parameter; Parquet is the default because it needs nothing
beyond Spark.  ``table_merge_schema`` keeps the union of stored and new
columns on Parquet by aligning the new rows to the stored schema first
(Parquet's own ``mergeSchema`` only applies when reading).
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("carelake")


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a stored table."""
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (any Hadoop file system)."""
    try:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))
    except Exception:
        return True


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of a stored table, or None when nothing is stored there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def table_overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    observe: dict | None = None,
    label: str | None = None,
) -> dict:
    """Replace a stored table with ``df``; returns metrics observed during
    the write (``observe`` maps names to aggregate Columns), so counts cost no
    extra pass over the data."""
    metrics: dict = {}
    exprs = dict(observe or {})
    exprs.setdefault("rows", F.count(F.lit(1)))
    obs = Observation(label or "write")
    df = df.observe(obs, *[e.alias(n) for n, e in exprs.items()])
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    metrics = dict(obs.get)
    log.info("wrote %s: %s", label or path, metrics)
    return metrics


def align_to_stored(df: DataFrame, stored: StructType) -> DataFrame:
    """Stored columns first (in stored order, stored types), then the new
    columns of ``df`` in its order; columns missing from ``df`` are NULL."""
    have = set(df.columns)
    cols = [
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in stored.fields
    ]
    stored_names = {f.name for f in stored.fields}
    cols += [F.col(f"`{c}`") for c in df.columns if c not in stored_names]
    return df.select(*cols)


def table_merge_schema(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    label: str | None = None,
) -> dict:
    """Replace the rows of a stored table while keeping every stored column
    (NULL where the new rows lack it) and adding the new ones."""
    stored = stored_schema(spark, path, fmt)
    if stored is not None:
        df = align_to_stored(df, stored)
    return table_overwrite(df, path, fmt, label=label)
