"""Rows dealt to tasks by a key, in shares that stay small however large the table is.

A session's number of shuffle partitions is fixed, so the rows that one task
has to sort or group grow with the table.  Here the number of tasks grows instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 200_000


def tasks_for(rows: int) -> int:
    """So many tasks that each gets about ``ROWS_PER_TASK`` rows at most."""
    return max(1, -(-rows // ROWS_PER_TASK))


def tasks_for_table(stored: DataFrame) -> int:
    """The tasks that share the rows of a stored table, one for each core at least."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, tasks_for(stored.count()))


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of a key in one task, and tasks in proportion to the rows (one for each core at least).

    Later steps by the same key need no other shuffle.  The rows are counted
    first, so pass a stored table, whose files tell their number of rows.
    """
    return df.repartition(tasks_for_table(df), *keys)


@contextmanager
def shuffles_shared_by(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Tables written inside are shuffled to ``tasks`` partitions at least.

    A grouping that is first combined where its rows lie always uses the session's number.  So that
    number is raised for the write, and a frequent key still does not gather its rows in one task.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), tasks)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
