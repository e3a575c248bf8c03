"""Child records that wait for their patient.

Diagnoses, lab results and prescriptions may arrive before the first message
of their patient.  One streaming query reads all four feeds.  Each child row is
written once: when its patient is known, or when the patient has not come in
time.  Stored under ``root`` are

* ``patients``: the first arrival of every patient_id, a keyed table;
* ``decided``: one folder of finished rows for each micro-batch;
* ``waiting``: the rows still open after each micro-batch, of which only the
  newest folder is read.

Only arrival times decide, so a micro-batch that runs again after a stop gives
the same rows; a folder that it had already written stays.  The join with the first
arrivals has one row for each patient on its right side, so a patient with very
many children can be split over tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.schemas import FEED_KEYS
from carelake.sources.keyed_table import KeyedTable, committed_batches
from carelake.streaming.feeds import feed_stream, run_available

CHILD_FEEDS = ("diagnoses", "lab_results", "medications")
DAY = 86_400_000_000  # microseconds
ROW = ("table_name", "record_id", "patient_id", "received_at")


def _first_arrivals(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/patients", ["patient_id"], "received_at", keep="first")


def _write_once(rows: DataFrame, folder: str, batch_id: int) -> None:
    if batch_id not in dict(committed_batches(rows.sparkSession, folder)):
        rows.write.mode("errorifexists").parquet(f"{folder}/seq={batch_id:010d}-{uuid.uuid4().hex[:8]}")


def _with_status(rows: DataFrame, arrivals: DataFrame, wait_days: int) -> DataFrame:
    """Rows with the first arrival of their patient, if it is in time."""
    first = arrivals.select(F.col("patient_id").alias("_patient"), F.col("received_at").alias("_first"))
    in_time = F.unix_micros("_first") <= F.unix_micros("received_at") + wait_days * DAY
    status = (
        F.when(F.col("patient_received_at").isNull(), "orphan")
        .when(F.col("patient_received_at") > F.col("received_at"), "after_wait")
        .otherwise("on_arrival")
    )
    joined = rows.join(first, F.col("patient_id") == F.col("_patient"), "left")
    return joined.select(*ROW, F.when(in_time, F.col("_first")).alias("patient_received_at")).withColumn("status", status)


def run_child_matching(
    spark: SparkSession,
    landing_path: str,
    root: str,
    checkpoint_path: str,
    wait_days: int = 120,
    late_days: int = 7,
    continuous: bool = False,
) -> StreamingQuery:
    """Match arriving child rows with their patients.

    ``landing_path`` has one folder for each feed.  A row is given up once
    patients that arrived ``late_days`` after its waiting time have been read;
    patient messages may be out of order by that much.  Rows with a
    null patient_id never match.  Copies of a row arrive at the same time.
    """
    patients = _first_arrivals(spark, root)
    decided_path, waiting_path = f"{root}/decided", f"{root}/waiting"

    def rows_of(name: str) -> DataFrame:
        feed = feed_stream(spark, f"{landing_path}/{name}/*", name)
        return feed.select(F.lit(name).alias("table_name"), F.col(FEED_KEYS[name]).alias("record_id"), "patient_id", "received_at")

    def match(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            patients.merge(batch.filter("table_name = 'patients'").select("patient_id", "received_at"))
            arrivals = patients.current()
            children = batch.filter("table_name != 'patients'")
            earliest = children.agg(F.min("received_at")).first()[0]
            before = [p for seq, p in committed_batches(spark, decided_path) if seq < batch_id]
            if before and earliest is not None:
                # A copy has the arrival time of its first, so only rows from then on can hold it.
                known = spark.read.parquet(*before).filter(F.col("received_at") >= F.lit(earliest))
                known = known.select(F.col("table_name").alias("_table"), F.col("record_id").alias("_record"))
                same = (F.col("table_name") == F.col("_table")) & F.col("record_id").eqNullSafe(F.col("_record"))
                children = children.join(known, same, "left_anti")
            open_before = [p for seq, p in committed_batches(spark, waiting_path) if seq < batch_id]
            if open_before:
                children = children.unionByName(spark.read.parquet(open_before[-1]))
            rows = _with_status(children.dropDuplicates(["table_name", "record_id"]), arrivals, wait_days)
            newest = arrivals.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
            over = F.unix_micros("received_at") + (wait_days + late_days) * DAY < newest
            rows = rows.withColumn("_done", (F.col("status") != "orphan") | over).persist()
            try:
                _write_once(rows.filter("_done").drop("_done"), decided_path, batch_id)
                _write_once(rows.filter("NOT _done").select(*ROW), waiting_path, batch_id)
            finally:
                rows.unpersist()
        finally:
            batch.unpersist()

    feeds = rows_of("patients")
    for name in CHILD_FEEDS:
        feeds = feeds.unionByName(rows_of(name))
    writer = feeds.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(match)
    return run_available(writer, continuous)


def matched_children(spark: SparkSession, root: str) -> DataFrame:
    """Every child row read so far; those still waiting count as orphans."""
    decided = spark.read.parquet(*[p for _, p in committed_batches(spark, f"{root}/decided")])
    waiting = spark.read.parquet(committed_batches(spark, f"{root}/waiting")[-1][1])
    never = waiting.withColumns({"patient_received_at": F.lit(None).cast("timestamp"), "status": F.lit("orphan")})
    return decided.unionByName(never)
