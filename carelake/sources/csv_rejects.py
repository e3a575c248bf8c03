"""What could not be read of a CSV delivery, field by field.

A permissive scan keeps every line and turns what does not fit into NULL.
``load_csv`` does the same and also stores one row for each fault, with the file and
the line as written, so that a delivery can be corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from carelake.schemas import table_schema
from carelake.sources.csv import TIMESTAMP_FORMAT
from carelake.sources.tables import table_overwrite

LINE = "_line"  # text of a line with a fault, NULL for sound ones
_OPTIONS = {
    "escape": '"', "multiLine": "true", "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_scan_with_lines(spark: SparkSession, path: str, schema: StructType, source_file: Column | None = None) -> DataFrame:
    """Typed rows, the text of lines with a fault and the name of their file."""
    name = F.element_at(F.split("_metadata.file_path", "/"), -1) if source_file is None else source_file
    with_line = StructType(list(schema.fields)).add(LINE, StringType())
    reader = spark.read.schema(with_line).options(**_OPTIONS, header="true", mode="PERMISSIVE", columnNameOfCorruptRecord=LINE)
    return reader.csv(path).select(*schema.names, LINE, name.alias("_file"))


def rejected_fields(rows: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """One row per fault of the lines that ``csv_scan_with_lines`` marked.

    ``bad_value``: a field that is not of its column's type; ``short_line``: the
    first missing column; ``long_line``: the text of the first field too many.
    """
    names, n = schema.names, len(schema.names)
    as_text = ", ".join(f"c{k} string" for k in range(n + 1))
    unquoted = F.regexp_replace(LINE, r'"(?:[^"]|"")*+"', "")
    faulty = rows.filter(F.col(LINE).isNotNull()).select(
        "*", F.from_csv(F.col(LINE), as_text, _OPTIONS).alias("_text"), F.size(F.split(unquoted, ",", -1)).alias("_n")
    )
    fault = lambda problem, column, text: F.struct(F.lit(problem).alias("problem"), column.alias("column_name"), text.alias("field_text"))
    no_text = F.lit(None).cast("string")
    bad = [
        F.when(F.col(name).isNull() & (F.col(f"_text.c{k}") != ""), fault("bad_value", F.lit(name), F.col(f"_text.c{k}")))
        for k, name in enumerate(names) if not isinstance(schema[name].dataType, StringType)
    ]
    missing = F.element_at(F.array(*map(F.lit, names)), F.least(F.col("_n") + 1, F.lit(n)))
    short = F.when(F.col("_n") < n, fault("short_line", missing, no_text))
    long = F.when(F.col("_n") > n, fault("long_line", no_text, F.col(f"_text.c{n}")))
    faults = faulty.withColumn("_fault", F.explode(F.filter(F.array(*bad, short, long), lambda x: x.isNotNull())))
    return faults.select(
        F.lit(table_name).alias("table_name"), F.col("_file").alias("source_file"), F.col(names[0]).cast("long").alias("record_id"),
        "_fault.problem", "_fault.column_name", "_fault.field_text", F.col(LINE).alias("line_text"),
    )


def load_csv(
    spark: SparkSession, path: str, name: str, bronze_path: str, rejects_path: str, source_file: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the CSV files of a feed into its bronze table and their faults into
    a table of their own; returns both as stored."""
    schema = table_schema(name)
    # The stored rows keep the faulty lines, so the files are parsed once.
    table_overwrite(csv_scan_with_lines(spark, path, schema, source_file), bronze_path, label=f"bronze/{name}")
    stored = spark.read.parquet(bronze_path)
    table_overwrite(rejected_fields(stored, schema, name), rejects_path, label=f"rejects/{name}")
    return stored.select(*schema.names), spark.read.parquet(rejects_path)
