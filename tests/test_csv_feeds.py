"""A full refresh gives the same tables from CSV deliveries as from Parquet."""

from __future__ import annotations

import datetime as dt

from carelake.context import RunContext
from carelake.operators.latest import earliest_per_key, latest_per_key
from carelake.sources.csv import csv_scan, csv_sink


def test_rows_without_a_time_lose_but_stay_if_alone(spark):
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(1, "none", None), (1, "old", t), (1, None, t + dt.timedelta(1)), (2, "alone", None), (None, "x", t)],
        "id long, v string, at timestamp",
    )
    assert {r.id: r.v for r in latest_per_key(rows, ["id"], "at").collect()} == {1: None, 2: "alone", None: "x"}
    assert {r.id: r.v for r in earliest_per_key(rows, ["id"], "at").collect()} == {1: "old", 2: "alone", None: "x"}


def test_compressed_delivery_reads_back(spark):
    rows = spark.createDataFrame([(1, 'a, "b"\nc'), (2, None)], "id INT, v STRING")
    path = RunContext.for_session(spark, "csv-gzip").path("d")
    csv_sink(rows, path, compression="gzip")
    assert all(f.endswith(".csv.gz") for f in csv_scan(spark, path, "id INT, v STRING").inputFiles())
    assert {r.id: r.v for r in csv_scan(spark, path, "id INT, v STRING").collect()} == {1: 'a, "b"\nc', 2: None}
