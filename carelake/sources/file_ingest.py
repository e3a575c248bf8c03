"""Incremental ingest of delivery files into an append-only bronze table.

A delivery is known by its name, the ``source_file`` of its rows, not by the
path it was found at.  Each run takes the files that arrived since the last
one, leaves out deliveries whose names are stored already, and appends the
rest as one batch folder.  A folder counts only once Spark has committed it,
so a stopped run leaves nothing visible and the next run takes its files
again.  Stored files are never rewritten.

A delivery must be complete when its files appear, and lie in one folder; if
one run finds it in several folders, it loads the first of them by name.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import FEED_SCHEMAS
from carelake.sources.keyed_table import committed_batches
from carelake.streaming.feeds import feed_stream, run_available

log = logging.getLogger("carelake")

CHECKPOINT_DIR = "_ingest_checkpoint"
RECORD_DIR = "_loaded_files"


def loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Names of all loaded deliveries with the sequence of their batch.

    The record lies beside the batches.  It is made up for any batch that was
    committed by a run that stopped before recording it.
    """
    record = f"{table_path.rstrip('/')}/{RECORD_DIR}"
    known = {seq for seq, _ in committed_batches(spark, record)}
    for seq, path in committed_batches(spark, table_path):
        if seq not in known:
            names = spark.read.parquet(path).select("source_file", F.lit(seq).alias("batch")).distinct()
            names.write.parquet(f"{record}/seq={seq:010d}-{uuid.uuid4().hex[:8]}")
    stored = [path for _, path in committed_batches(spark, record)]
    return spark.read.parquet(*stored) if stored else spark.createDataFrame([], "source_file string, batch int")


def _append_new(rows: DataFrame, table_path: str, run_time: _dt.datetime) -> dict:
    """Append the deliveries among ``rows`` that are not stored yet."""
    spark = rows.sparkSession
    loaded = loaded_files(spark, table_path).select("source_file").distinct()
    folders = rows.groupBy("source_file").agg(F.min("_folder").alias("_folder"))
    wanted = folders.join(loaded, "source_file", "left_anti").select(F.col("source_file").alias("_name"), F.col("_folder").alias("_from"))
    new = rows.join(wanted, F.col("source_file").eqNullSafe(F.col("_name")) & (F.col("_folder") == F.col("_from")), "left_semi")
    batches = committed_batches(spark, table_path)
    seq = batches[-1][0] + 1 if batches else 1
    seen = Observation(f"ingest-{seq}")
    stamped = new.drop("_folder").withColumn("ingest_date", F.lit(run_time).cast("timestamp"))
    stamped.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{table_path.rstrip('/')}/seq={seq:010d}-{uuid.uuid4().hex[:8]}")
    return {"rows": seen.get["rows"], "files": loaded_files(spark, table_path).filter(F.col("batch") == seq).count()}


def ingest_new_files(spark: SparkSession, landing_path: str, table_path: str, name: str = "lab_results") -> dict:
    """Append the not-yet-loaded deliveries of one feed; returns the number
    of rows and deliveries this run loaded."""
    run_time = _dt.datetime.now(_dt.timezone.utc)
    metrics = {"rows": 0, "files": 0}

    def append(rows: DataFrame, _: int) -> None:
        for key, n in _append_new(rows, table_path, run_time).items():
            metrics[key] += n

    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    rows = feed_stream(spark, landing_path, name).select("*", folder.alias("_folder"))
    checkpoint = f"{table_path.rstrip('/')}/{CHECKPOINT_DIR}"
    run_available(rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))
    log.info("ingested into %s: %s", table_path, metrics)
    return metrics


def bronze_table(spark: SparkSession, table_path: str, name: str = "lab_results") -> DataFrame:
    """All loaded rows."""
    batches = [path for _, path in committed_batches(spark, table_path)]
    if not batches:
        return spark.createDataFrame([], f"{FEED_SCHEMAS[name]}, ingest_date TIMESTAMP")
    return spark.read.parquet(*batches)
