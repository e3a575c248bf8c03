"""CSV deliveries in, CSV exports out.

Deliveries are read under a declared schema with Spark's permissive
defaults: columns bind by position (header names are ignored), a field that
does not parse as its type becomes NULL, short lines are padded with NULLs
and extra fields are ignored, so no line is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_scan(
    spark: SparkSession, path: str, schema: str, timestamp_format: str = TIMESTAMP_FORMAT, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header row under ``schema``, binding by position.

    ``multi_line`` allows line breaks inside quoted fields, for which each file
    is read by one task; without them, False lets large files be split.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def csv_sink(
    df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT, rows_per_file: int = 1_000_000, compression: str = "none"
) -> None:
    """Write a table as CSV files with a header row, replacing the folder.

    Values are written exactly, surrounding spaces included.  Fields holding
    the separator, quotes or line breaks are quoted; NULL is an empty field and an empty string is ``""``; timestamps keep microseconds
    and zone; doubles are written in their shortest exact form.  No file has
    more than ``rows_per_file`` rows, so that readers can share the work.
    ``compression`` is a codec such as ``gzip``, which ``csv_scan`` reads as it is.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .option("escape", '"')
        .csv(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Export a table for downstream tools (see ``csv_sink``)."""
    csv_sink(df, path)


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back under its table schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
