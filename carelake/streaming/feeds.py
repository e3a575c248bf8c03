"""Streaming readers over a landing folder of delivery files, and a helper
that runs a query over everything currently available.

Delivery files arrive as Parquet under a landing folder (any layout that a
glob such as ``<landing>/*`` matches).  The file source records the files it
has processed in the query's checkpoint, so a restarted query continues with
the files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carelake.schemas import FEED_SCHEMAS


def feed_stream(
    spark: SparkSession,
    landing_path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A feed read as a stream of delivery files, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def run_available(writer: DataStreamWriter, continuous: bool = False) -> StreamingQuery:
    """Start the query and, unless ``continuous``, process every file that
    is available now and stop (the query resumes from its checkpoint on the
    next run)."""
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
