"""Table writes, keyed merges, CSV round trips and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from carelake import jobs
from carelake.context import RunContext
from carelake.operators import spread
from carelake.plans import gold
from carelake.plans.layers import build_silver, silver_from_feeds
from carelake.plans.silver import silver_lab_results
from carelake.schemas import FEED_SCHEMAS, GOLD_FEATURES_DDL
from carelake.sources.csv import export_csv, read_exported_csv
from carelake.sources.keyed_table import KeyedTable
from carelake.sources.tables import table_merge_schema, table_overwrite, table_scan
from tests.conftest import feed_dir

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_merge_schema_keeps_union_of_columns(spark):
    ctx = RunContext.for_session(spark, "schema-merge")
    path = ctx.path("t")
    table_overwrite(spark.createDataFrame([(1, "a", "x")], "id LONG, first STRING, g STRING"), path)
    table_merge_schema(spark, spark.createDataFrame([(2, "M", "z"), (3, "F", None)], "id INT, g STRING, last STRING"), path)
    out = table_scan(spark, path)
    assert out.columns == ["id", "first", "g", "last"]
    assert dict(out.dtypes)["id"] == "bigint"
    assert sorted(tuple(r) for r in out.collect()) == [(2, None, "M", "z"), (3, None, "F", None)]


def test_overwrite_replaces_rows(spark):
    ctx = RunContext.for_session(spark, "overwrite")
    path = ctx.path("t")
    df = spark.createDataFrame([(1,), (2,)], "id INT")
    table_overwrite(df, path)
    metrics = table_overwrite(df, path)
    assert metrics["rows"] == 2 and table_scan(spark, path).count() == 2


def test_keyed_table_newest_wins_and_replay_is_harmless(spark):
    ctx = RunContext.for_session(spark, "keyed")
    table = KeyedTable(spark, ctx.path("k"), ["id"], "at")
    b1 = spark.createDataFrame([(1, "a", T), (2, "b", T)], "id LONG, v STRING, at TIMESTAMP")
    late = spark.createDataFrame([(1, "old", T - dt.timedelta(days=1)), (3, "c", T)], "id LONG, v STRING, at TIMESTAMP")
    newer = spark.createDataFrame([(2, "b2", T + dt.timedelta(days=1))], "id LONG, v STRING, at TIMESTAMP")
    assert table.merge(b1)["inserted"] == 2
    m = table.merge(late)
    assert (m["inserted"], m["updated"]) == (1, 0)
    assert table.merge(newer)["updated"] == 1
    before = sorted(tuple(r) for r in table.current().collect())
    replay = table.merge(newer)
    assert (replay["inserted"], replay["updated"]) == (0, 0)
    assert sorted(tuple(r) for r in table.current().collect()) == before
    assert {r.id: r.v for r in table.current().collect()} == {1: "a", 2: "b2", 3: "c"}


def test_keyed_table_ignores_uncommitted_batch(spark):
    ctx = RunContext.for_session(spark, "keyed-partial")
    table = KeyedTable(spark, ctx.path("k"), ["id"], "at")
    table.merge(spark.createDataFrame([(1, "a", T)], "id LONG, v STRING, at TIMESTAMP"))
    partial = ctx.path("k", "seq=0000000009-deadbeef")
    spark.createDataFrame([(1, "partial", T + dt.timedelta(days=2), 9)], "id LONG, v STRING, at TIMESTAMP, _seq INT").write.parquet(partial)
    os.remove(partial.replace("file:", "") + "/_SUCCESS")
    assert {r.id: r.v for r in table.current().collect()} == {1: "a"}


def test_csv_export_round_trip(spark):
    folder = feed_dir("odd")
    ctx = RunContext.for_session(spark, "csv")
    s = silver_from_feeds(spark, folder, ctx)
    g = ctx.materialize(gold.gold_features(s.patients, s.diagnoses, s.lab_results, s.medications, ctx), "gold")
    path = ctx.path("export")
    export_csv(g, path)
    export_csv(g, path)
    back = read_exported_csv(spark, path, GOLD_FEATURES_DDL)
    assert back.count() == g.count()
    assert back.exceptAll(g).count() == 0 and g.exceptAll(back).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark):
    folder = feed_dir("sf0.01")
    ctx = RunContext.for_session(spark, "plans")
    s = silver_from_feeds(spark, folder, ctx)
    g = gold.gold_features(s.patients, s.diagnoses, s.lab_results, s.medications, ctx)
    plan = _plan(g)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    dx_plan = _plan(s.diagnoses)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+),", dx_plan)
    assert exchanges and all(e.startswith(("diagnosis_id", "_k_diagnosis_id", "coalesce(diagnosis_id", "coalesce(_k_diagnosis_id")) for e in exchanges), exchanges
    meds = _plan(jobs.medication_features(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", meds)
    assert schemas and all("dosage" not in r and "frequency" not in r for r in schemas), schemas


def test_full_refresh_writes_ten_tables(spark):
    summary = {(r.layer, r.table_name): r.row_count for r in jobs.full_refresh_run(spark, feed_dir("sf0.001")).collect()}
    assert len(summary) == 10
    assert summary[("gold", "data_quality_metrics")] == 7
    assert summary[("gold", "patient_readmission_features")] == summary[("silver", "patients")]
    gold_rows = jobs.gold_readmission_features(spark, feed_dir("sf0.001"))
    assert gold_rows.select(F.countDistinct("feature_generation_date")).first()[0] == 1


def test_lab_rows_are_not_gathered_by_test(spark):
    rows = [(i, 1, "Glucose", float(i % 7), "2024-01-01", "1-5", "f", T) for i in range(50)]
    labs = spark.createDataFrame(rows, FEED_SCHEMAS["lab_results"])
    flagged = silver_lab_results(labs, RunContext.for_session(spark, "fence-join"))
    plan = _plan(flagged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
    assert flagged.count() == 50


def test_a_larger_feed_gets_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    rows = [(i // 2, i % 9, "Glucose", float(i % 7), "2024-01-01", "1-5", "f", T) for i in range(800)]
    ctx = RunContext.for_session(spark, "small-tasks")
    raw = {"lab_results": ctx.materialize(spark.createDataFrame(rows, FEED_SCHEMAS["lab_results"]), "labs")}
    labs = build_silver(raw, ctx).lab_results
    shares = [r["count"] for r in labs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 400 and max(shares) <= 40, shares
    assert gold.lab_features(labs).agg(F.sum("num_lab_tests")).first()[0] == 400


def test_mapped_lab_rows_are_stored_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    rows = [(i, i % 9, "hgb", float(i % 7), "2024-01-01", "1-5", "f", T) for i in range(800)]
    spark.createDataFrame(rows, FEED_SCHEMAS["lab_results"]).write.parquet(str(tmp_path / "lab_results.parquet"))
    features = jobs.lab_test_name_mapping(spark, str(tmp_path))
    assert len(features.inputFiles()) > 20
    assert features.agg(F.sum("num_lab_tests")).first()[0] == 800


def _small_feeds(spark, folder) -> str:
    """400 patients, each with one row in every other feed."""
    rows = {
        "patients": [(i, f"n{i}", "x", "1980-01-01", 40, "F", "2024-01-01", "2024-01-03", 2, i % 2, "f", T) for i in range(400)],
        "diagnoses": [(i, i, "E11", "d", 1, "f", T) for i in range(400)],
        "lab_results": [(i, i, "Glucose", 5.0, "2024-01-01", "1-5", "f", T) for i in range(400)],
        "medications": [(i, i, "Metformin", "1", "1", "2024-01-01", None, "f", T) for i in range(400)],
    }
    for name, feed in rows.items():
        spark.createDataFrame(feed, FEED_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_features_are_joined_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    features = jobs.gold_unique_patient_features(spark, _small_feeds(spark, tmp_path))
    shares = [r["count"] for r in features.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 400 and max(shares) <= 30, shares
    assert features.filter("num_diagnoses = 1 AND num_lab_tests = 1 AND num_medications = 1").count() == 400


def test_features_are_grouped_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        features = jobs.gold_unique_patient_features(spark, _small_feeds(spark, tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = {os.path.dirname(f) for f in features.inputFiles() if "/features-" in f}
    assert len(stored) == 3
    for folder in stored:
        shares = [r["count"] for r in spark.read.parquet(folder).groupBy(F.input_file_name()).count().collect()]
        assert sum(shares) == 400 and max(shares) <= 30, shares
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_a_refresh_joins_features_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    features = jobs.gold_readmission_features(spark, _small_feeds(spark, tmp_path))
    assert len(features.inputFiles()) >= 30
    assert features.filter("num_diagnoses = 1 AND num_lab_tests = 1 AND num_medications = 1").count() == 400
