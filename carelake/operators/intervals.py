"""Searches and merges over the dates of keyed records.

Each step first reduces the records of a key to one row per date.  A key has
only as many of those as the calendar has days, however many records it holds,
so the ordered windows that follow work on short groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_after(records: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """For each record the next one of its key: the earliest ``start`` after
    the record's ``end``, the lowest id among equal ones.

    Adds ``next_id`` and ``next_start``, NULL where there is none.  A record is
    never its own successor, even if it starts after it ends.
    """
    by_id = Window.partitionBy(key, start).orderBy(id_col)
    lowest = records.filter(F.col(start).isNotNull()).select(key, start, id_col)
    lowest = lowest.withColumn("_rank", F.row_number().over(by_id)).filter(F.col("_rank") <= 2)
    days = lowest.groupBy(key, F.col(start).alias("_day")).agg(
        F.min(id_col).alias("first"), F.max(F.when(F.col("_rank") == 2, F.col(id_col))).alias("second")
    )
    following = Window.partitionBy(key).orderBy("_day")
    later = F.lead(F.struct(F.col("first"), F.col("_day").alias("day"))).over(following).alias("later")
    days = days.select(key, "_day", F.lit(1).alias("_is_start"), F.struct("first", "second", F.col("_day").alias("day"), later).alias("_found"))

    asked = records.filter(F.col(end).isNotNull()).select(key, F.col(end).alias("_day")).distinct().withColumn("_is_start", F.lit(0))
    # From the last day back; on equal days the question comes first and does not see the start.
    back = Window.partitionBy(key).orderBy(F.desc("_day"), "_is_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = days.unionByName(asked, allowMissingColumns=True).withColumn("_found", F.last("_found", ignorenulls=True).over(back))
    answers = answers.filter("_is_start = 0").select(F.col(key).alias("_key"), F.col("_day").alias("_end"), "_found")

    joined = records.join(answers, (F.col(key) == F.col("_key")) & (F.col(end) == F.col("_end")), "left")
    found, own = F.col("_found"), F.col("_found.first") == F.col(id_col)
    alone = own & found["second"].isNull()
    return joined.withColumns(
        {
            "next_id": F.when(alone, found["later"]["first"]).when(own, found["second"]).otherwise(found["first"]),
            "next_start": F.when(alone, found["later"]["day"]).otherwise(found["day"]),
        }
    ).drop("_key", "_end", "_found")


def merged_intervals(records: DataFrame, key: str, id_col: str, start: str, end: str, gap_days: int = 1) -> DataFrame:
    """Intervals of a key that overlap or follow within ``gap_days``, as one.

    One row per merged interval: ``number`` from 1 by date, its ``start`` and
    ``end``, ``n_records``, ``first_id`` and ``next_start``.
    """
    days = records.groupBy(key, F.col(start).alias("_start")).agg(
        F.max(end).alias("_end"), F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_id")
    )
    by_start = Window.partitionBy(key).orderBy("_start")
    reach = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("_start") > F.date_add(reach, gap_days)), 1).otherwise(0)
    numbered = days.withColumn("_opens", opens).withColumn("number", F.sum("_opens").over(by_start))
    merged = numbered.groupBy(key, "number").agg(
        F.min("_start").alias("start"), F.max("_end").alias("end"), F.sum("_n").alias("n_records"), F.min("_id").alias("first_id")
    )
    return merged.withColumn("next_start", F.lead("start").over(Window.partitionBy(key).orderBy("number")))


def active_on(days: DataFrame, spans: DataFrame, key: str, day: str, bucket_days: int = 64) -> DataFrame:
    """Spans of the same key that hold a day: an equi-join on stretches of days.

    ``days`` has distinct (``key``, ``day``) rows, ``spans`` the columns
    ``start`` and ``end``, an open end being NULL.  Spans are first clipped to the days
    of their key, so even endless ones meet only stretches that hold days.
    """
    bucket = lambda d: F.floor(F.unix_date(d) / bucket_days)
    known = days.groupBy(key).agg(F.min(day).alias("_from"), F.max(day).alias("_to"))
    clipped = spans.join(known, key).filter((F.col("start") <= F.col("_to")) & (F.col("end").isNull() | (F.col("end") >= F.col("_from"))))
    stretch = F.sequence(bucket(F.greatest("start", "_from")), bucket(F.least("end", "_to")))
    clipped = clipped.withColumn("_bucket", F.explode(stretch)).drop("_from", "_to")
    met = days.withColumn("_bucket", bucket(F.col(day))).join(clipped, [key, "_bucket"])
    return met.filter((F.col("start") <= F.col(day)) & (F.col("end").isNull() | (F.col("end") >= F.col(day)))).drop("_bucket")


def within_days(later: Column, earlier: Column, days: int) -> Column:
    """1 if ``later`` is at most ``days`` days after ``earlier``, else 0 (NULL gives 0)."""
    return F.when(F.datediff(later, earlier) <= days, F.lit(1)).otherwise(F.lit(0))
