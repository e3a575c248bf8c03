"""Streaming merges of arriving patient and medication messages.

Each micro-batch is merged into keyed tables (see
``carelake.sources.keyed_table``); a replayed micro-batch changes nothing,
so the ``foreachBatch`` sinks are idempotent and the checkpoint gives
exactly-once results across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.dates import parse_birth_date
from carelake.functions.text import fingerprint
from carelake.operators.latest import earliest_per_key, latest_per_key
from carelake.plans.silver import SILVER_MEDICATIONS_COLUMNS, clean_medications
from carelake.schemas import FEED_SCHEMAS, column_names
from carelake.sources.keyed_table import KeyedTable
from carelake.streaming.feeds import feed_stream, run_available

PATIENT_COLUMNS = column_names(FEED_SCHEMAS["patients"])


def run_patient_upsert(
    spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str, continuous: bool = False
) -> StreamingQuery:
    """Upsert each micro-batch of patient messages by patient_id; the newest
    message wins and older late ones change nothing."""
    table = KeyedTable(spark, table_path, ["patient_id"], "received_at", tie_break="columns")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*PATIENT_COLUMNS))

    writer = feed_stream(spark, landing_path, "patients").writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(upsert)
    return run_available(writer, continuous)


def current_patients(spark: SparkSession, table_path: str) -> DataFrame:
    return KeyedTable(spark, table_path, ["patient_id"], "received_at").current()


def run_silver_medications(
    spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str, continuous: bool = False
) -> StreamingQuery:
    """Silver medications maintained per micro-batch: names canonicalised,
    dates parsed, rewrites labelled, ``processed_date`` the batch time; a
    medication_id's row is replaced by a message with a later received_at."""
    table = KeyedTable(spark, table_path, ["medication_id"], "received_at")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, ["medication_id"], "received_at")
        cleaned = clean_medications(newest).withColumn("processed_date", F.current_timestamp())
        table.merge(cleaned.select(*SILVER_MEDICATIONS_COLUMNS, "received_at"))

    writer = feed_stream(spark, landing_path, "medications").writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(upsert)
    return run_available(writer, continuous)


def current_silver_medications(spark: SparkSession, table_path: str) -> DataFrame:
    cur = KeyedTable(spark, table_path, ["medication_id"], "received_at").current()
    return cur.select(*SILVER_MEDICATIONS_COLUMNS)


def run_duplicate_flags(
    spark: SparkSession, root: str, checkpoint_path: str, landing_path: str, continuous: bool = False
) -> StreamingQuery:
    """Keep each patient_id's first message with its fingerprint across
    micro-batches.  Of messages that tie, the content decides, so a batch that
    runs again after a stop stores the same rows."""
    firsts = _first_messages(spark, root)

    def record(batch: DataFrame, batch_id: int) -> None:
        first = earliest_per_key(batch.select(*PATIENT_COLUMNS), ["patient_id"], "received_at", "columns")
        firsts.merge(first.select(
            "patient_id",
            F.col("received_at").alias("first_received_at"),
            fingerprint("first_name", "last_name", parse_birth_date("date_of_birth")).alias("fingerprint"),
        ))

    writer = feed_stream(spark, landing_path, "patients").writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(record)
    return run_available(writer, continuous)


def _first_messages(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/first_messages", ["patient_id"], "first_received_at", keep="first")


def duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every patient_id with the first one seen with its fingerprint (earliest
    first message, then lowest id), derived from the stored first messages."""
    firsts = _first_messages(spark, root).current()
    owners = firsts.groupBy("fingerprint").agg(
        F.min(F.struct("first_received_at", "patient_id"))["patient_id"].alias("first_seen_patient_id")
    )
    joined = firsts.join(owners, firsts["fingerprint"].eqNullSafe(owners["fingerprint"])).drop(owners["fingerprint"])
    return joined.select(
        "patient_id",
        "first_received_at",
        "fingerprint",
        "first_seen_patient_id",
        F.when(F.col("first_seen_patient_id") != F.col("patient_id"), 1).otherwise(0).cast("int").alias("is_duplicate"),
    )

