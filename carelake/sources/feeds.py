"""Raw feed readers.

A feed folder holds one table per feed, ``<folder>/<feed>.parquet`` or
``<feed>.csv`` (a file or a folder of files), read under the feed's declared schema so that a
delivery with drifting types fails loudly instead of silently re-typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import FEED_SCHEMAS
from carelake.sources.csv import csv_scan


def feed_path(feed_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{feed_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, feed_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed under its declared schema.  CSV files have a header
    row; their empty fields are NULL."""
    if fmt == "csv":
        return csv_scan(spark, feed_path(feed_dir, name, fmt), FEED_SCHEMAS[name])
    return spark.read.schema(FEED_SCHEMAS[name]).format(fmt).load(feed_path(feed_dir, name, fmt))


def read_feeds(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_feed(spark, feed_dir, name, fmt) for name in FEED_SCHEMAS}
