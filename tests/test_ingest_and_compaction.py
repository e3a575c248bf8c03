"""Deliveries load once whatever their path; folding batches changes no row."""

from __future__ import annotations

import datetime as dt
import os

from carelake.context import RunContext
from carelake.schemas import FEED_SCHEMAS
from carelake.sources.file_ingest import bronze_table, ingest_new_files
from carelake.sources.keyed_table import KeyedTable

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(table):
    return sorted(tuple(r) for r in table.current().collect())


def test_delivery_under_a_new_path_adds_nothing(spark):
    ctx = RunContext.for_session(spark, "ingest")
    landing, table = ctx.path("landing"), ctx.path("bronze")

    def deliver(folder, name, ids):
        rows = [(i, 1, "Glucose", 1.0, "2024-01-01", None, name, T) for i in ids]
        spark.createDataFrame(rows, FEED_SCHEMAS["lab_results"]).coalesce(1).write.parquet(f"{landing}/{folder}")

    deliver("a", "one.csv", [1, 1, 2])
    deliver("b", "one.csv", [1, 1, 2])
    assert ingest_new_files(spark, landing + "/*", table) == {"rows": 3, "files": 1}
    deliver("c", "one.csv", [1, 1, 2])
    deliver("d", "two.csv", [3])
    assert ingest_new_files(spark, landing + "/*", table) == {"rows": 1, "files": 1}
    assert ingest_new_files(spark, landing + "/*", table) == {"rows": 0, "files": 0}
    assert sorted(r.lab_id for r in bronze_table(spark, table).collect()) == [1, 1, 2, 3]


def test_folding_keeps_current_rows_and_skips_folded_batches(spark):
    ctx = RunContext.for_session(spark, "fold")
    table = KeyedTable(spark, ctx.path("k"), ["id"], "at")
    batches = [
        spark.createDataFrame([(i, f"v{n}", T + dt.timedelta(days=n)) for i in ids], "id long, v string, at timestamp")
        for n, ids in enumerate([(1, 2), (2, 3), (3, 4)])
    ]
    for batch in batches:
        table.merge(batch)
    before = _rows(table)
    stopped = ctx.path("k", "base=0000000002-deadbeef")  # a fold that stopped before its commit
    batches[0].write.parquet(stopped)
    os.remove(stopped.replace("file:", "") + "/_SUCCESS")
    assert _rows(table) == before
    assert table.compact(through=2) == 2 and table.compact(through=2) == 2
    assert _rows(table) == before
    assert {r.id: r.v for r in table.base().collect()} == {1: "v0", 2: "v1", 3: "v1"}
    read = {os.path.basename(os.path.dirname(f)).split("-")[0] for f in table.versions().inputFiles()}
    assert read == {"base=0000000002", "seq=0000000003"}
    assert table.merge(batches[1])["updated"] == 0 and _rows(table) == before
