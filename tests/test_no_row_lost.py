"""Jobs that keep state lose no row: ties, late messages, future dates and
batches that run twice.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.functions.numeric import pct
from carelake.plans.incremental import VersionHistory
from carelake.schemas import FEED_SCHEMAS
from carelake.streaming.labs import daily_lab_volume_table, run_daily_lab_volume
from carelake.streaming.records import duplicate_flags, run_duplicate_flags


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def deliver(spark, path, feed, rows):
    """Add rows to a landing folder; columns that are not given are null."""
    given = {k: v for k, v in rows[0].items()}
    df = spark.createDataFrame([tuple(r[k] for k in given) for r in rows], list(given))
    schema = spark.createDataFrame([], FEED_SCHEMAS[feed]).schema
    df.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).coalesce(1).write.mode("append").parquet(path)


def test_rates_round_midpoints_up(spark):
    row = spark.sql("SELECT 23 a, 160 b, 41 c, 160 d, 0 e").select(pct("a", "b"), pct("c", "d"), pct("a", "e")).first()
    assert tuple(row) == (14.38, 25.63, None)


def test_history_keeps_tied_and_late_messages(spark):
    history = VersionHistory(RunContext.for_session(spark, "history"), "people", "id", ["id", "name"])
    for rows in ([(1, "A", at(1)), (1, "B", at(1))], [(1, "D", at(4))], [(1, "D", at(4))], [(1, "C", at(2))]):
        history.apply(spark.createDataFrame(rows, "id long, name string, received_at timestamp"))
    versions = history.current().orderBy("valid_from", "name").collect()
    assert [v["name"] for v in versions] == ["A", "B", "C", "D"]
    assert [v["is_current"] for v in versions] == [0, 0, 0, 1]


def test_future_reading_makes_no_other_late(spark, tmp_path):
    paths = [str(tmp_path / p) for p in ("in", "table", "state")]
    lab = lambda i, day, received: {"lab_id": i, "test_name": "WBC", "test_value": 5.0, "test_date": day, "received_at": received}
    for rows in ([lab(1, "2099-01-01", at(1))], [lab(2, "2024-01-02", at(2)), lab(3, "2024-01-02", at(3))], [lab(2, "2024-01-02", at(4))]):
        deliver(spark, paths[0], "lab_results", rows)
        run_daily_lab_volume(spark, *paths)
    counts = {str(r["test_date"]): r["n_results"] for r in daily_lab_volume_table(spark, paths[1]).collect()}
    assert counts == {"2099-01-01": 1, "2024-01-02": 2}


def test_patients_survive_a_batch_that_runs_twice(spark, tmp_path):
    root, landing = str(tmp_path / "flags"), str(tmp_path / "in")
    person = lambda i, name, day: {"patient_id": i, "first_name": name, "last_name": "X", "date_of_birth": "2000-01-01", "received_at": at(day)}
    deliver(spark, landing, "patients", [person(1, "Ann", 1), person(1, "Bea", 1), person(2, "Ann", 2), person(3, "Cid", 3)])
    # A second state folder replays the batch, as after a stop before its commit.
    for state in ("first", "second"):
        run_duplicate_flags(spark, root, str(tmp_path / state), landing)
    flags = {r["patient_id"]: r["is_duplicate"] for r in duplicate_flags(spark, root).collect()}
    assert flags == {1: 0, 2: 1, 3: 0}
