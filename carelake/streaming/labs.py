"""Streaming jobs over arriving lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.dates import parse_date
from carelake.sources.keyed_table import KeyedTable
from carelake.streaming.feeds import feed_stream, run_available

LATENESS = "7 days"


def ingest_lab_results(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Append arriving lab rows, unchanged, to the bronze table with the
    processing time of their micro-batch as ``ingest_date``.

    The Parquet file sink commits each micro-batch in its metadata log, and
    readers of the table list files through that log, so a stopped and
    restarted query adds every row exactly once.
    """
    rows = feed_stream(spark, landing_path, "lab_results").withColumn("ingest_date", F.current_timestamp())
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return run_available(writer, continuous)


def daily_lab_volume(labs: DataFrame) -> DataFrame:
    """Daily count and mean reading per exact test name over a lab stream.

    A reading counts once per lab_id, needs an ISO test date, and is dropped
    when it arrives more than 7 days after the end (UTC) of its test day.
    Arrival time drives the watermark, so a reading dated in the future makes
    no other late.  Copies of a reading that are on time arrive within days of
    each other, which bounds the state that recognises them.
    """
    day = F.unix_date("test_date")
    dated = labs.withColumn("test_date", parse_date("test_date")).filter(F.col("test_date").isNotNull())
    on_time = dated.filter(F.unix_micros("received_at") <= (day + 8).cast("long") * 86_400_000_000)
    first = on_time.withWatermark("received_at", "30 days").dropDuplicatesWithinWatermark(["lab_id"])
    return first.groupBy("test_date", "test_name").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.sum("test_value").alias("_sum"),
        F.count("test_value").alias("_n_values"),
    )


def run_daily_lab_volume(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Keep the daily volume table current: every micro-batch upserts the
    days whose counts changed (update mode) into a keyed table."""
    table = KeyedTable(spark, table_path, ["test_date", "test_name"], "_batch")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "test_date",
            "test_name",
            F.col("n_results").cast("long"),
            F.try_divide(F.col("_sum"), F.col("_n_values").cast("double")).alias("avg_value"),
            F.lit(batch_id).cast("long").alias("_batch"),
        )
        table.merge(rows)

    agg = daily_lab_volume(feed_stream(spark, landing_path, "lab_results"))
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(upsert)
    return run_available(writer, continuous)


def daily_lab_volume_table(spark: SparkSession, table_path: str) -> DataFrame:
    table = KeyedTable(spark, table_path, ["test_date", "test_name"], "_batch")
    return table.current().drop("_batch")


def outlier_alerts(labs: DataFrame, fences: DataFrame) -> DataFrame:
    """Readings strictly outside their exact test's fences (NULL names use
    the NULL group's fences), at most one alert per lab_id."""
    f = fences.select(
        F.col("test_name").alias("_g"), F.col("lower_fence"), F.col("upper_fence")
    )
    joined = labs.join(f, F.col("test_name").eqNullSafe(F.col("_g")))
    alerts = joined.filter(
        F.col("test_value").isNotNull()
        & ((F.col("test_value") < F.col("lower_fence")) | (F.col("test_value") > F.col("upper_fence")))
    )
    return alerts.dropDuplicates(["lab_id"]).select(
        "lab_id", "patient_id", "test_name", "test_value", "lower_fence", "upper_fence", "received_at"
    )


def run_outlier_alerts(
    spark: SparkSession,
    landing_path: str,
    fences: DataFrame,
    table_path: str,
    checkpoint_path: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Append alerts for arriving readings to the alert table.  The fence
    table is static; the de-duplication state holds alerting ids only."""
    alerts = outlier_alerts(feed_stream(spark, landing_path, "lab_results"), fences)
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return run_available(writer, continuous)
