"""Raw loads equal their feeds, estimates keep their error bounds, and the
readmission model ranks unseen records better than chance."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.context import RunContext
from carelake.plans import model
from carelake.plans.bronze import bronze_ingest
from tests.conftest import feed_dir

SMALL = "sf0.01"


@pytest.mark.parametrize("name", ["patients", "diagnoses", "lab_results", "medications"])
def test_raw_load_equals_the_feed(spark, name):
    feed = spark.read.parquet(f"{feed_dir(SMALL)}/{name}.parquet")
    ctx = RunContext.for_session(spark, "loads")
    bronze_ingest(spark, feed_dir(SMALL), name, ctx)
    stored, _ = bronze_ingest(spark, feed_dir(SMALL), name, ctx)  # a second load replaces the first
    for table in (stored, getattr(jobs, f"bronze_{name}_ingest")(spark, feed_dir(SMALL))):
        rows = table.select(*feed.columns)
        assert table.count() == feed.count()
        assert rows.exceptAll(feed).isEmpty() and feed.exceptAll(rows).isEmpty()
        assert table.select("ingest_date").distinct().count() == 1
        assert ("data_quality_check" in table.columns) == (name == "patients")


@pytest.fixture(scope="module")
def readings(spark):
    """Sorted readings of each test, one for each lab_id."""
    labs = spark.read.parquet(feed_dir(SMALL) + "/lab_results.parquet").toPandas()
    labs = labs.sort_values("received_at").drop_duplicates("lab_id", keep="last")
    return {k: np.sort(g.dropna().to_numpy()) for k, g in labs.groupby(labs["test_name"].fillna("(null)"))["test_value"]}


def near_rank(values, got, share):
    """Whether a rank of the value is within 0.001 * n of ceil(share * n)."""
    low, high = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
    want, slack = math.ceil(share * len(values)), 0.001 * len(values)
    return low <= high and low - slack <= want <= high + slack


def test_estimated_percentiles(spark, readings):
    shares = {"q1": 0.25, "q3": 0.75}, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    for job, columns in zip((jobs.approx_lab_quartiles, jobs.approx_lab_percentiles), shares):
        rows = {"(null)" if r["test_name"] is None else r["test_name"]: r for r in job(spark, feed_dir(SMALL)).collect()}
        assert rows.keys() == readings.keys()
        for name, values in readings.items():
            assert rows[name]["n_values"] == len(values)
            for column, share in columns.items():
                assert near_rank(values, rows[name][column], share) if len(values) else rows[name][column] is None


def test_estimated_outlier_flags(spark, readings):
    flags = jobs.approx_lab_outlier_flags(spark, feed_dir(SMALL)).toPandas()
    assert flags["lab_id"].is_unique and len(flags) >= sum(map(len, readings.values()))
    for name, group in flags.groupby(flags["test_name"].fillna("(null)")):
        values, n = readings[name], len(readings[name])
        if not n:
            continue
        at = lambda p, d: values[int(np.clip(math.ceil(p * n) - 1 + d * math.floor(0.001 * n), 0, n - 1))]
        first, third = (at(0.25, -1), at(0.25, 1)), (at(0.75, -1), at(0.75, 1))
        lows = [a - 1.5 * (b - a) for a in first for b in third]
        highs = [b + 1.5 * (b - a) for a in first for b in third]
        v, flag = group["test_value"], group["is_outlier"]
        assert (flag[(v < min(lows)) | (v > max(highs))] == 1).all()
        assert (flag[((v >= max(lows)) & (v <= min(highs))) | v.isna()] == 0).all()


def test_estimated_patient_counts(spark):
    row = jobs.approx_unique_patients(spark, feed_dir(SMALL)).first()
    people = jobs.patient_fingerprints(spark, feed_dir(SMALL))
    records = spark.read.parquet(feed_dir(SMALL) + "/patients.parquet").select("patient_id").dropna().distinct().count()
    assert row["approx_patient_records"] == pytest.approx(records, rel=0.02)
    assert row["approx_identities"] == pytest.approx(people.select("fingerprint").distinct().count(), rel=0.02)


def test_risk_scores_rank_unseen_records(spark):
    folder = feed_dir("sf0.1")
    scores = jobs.readmission_risk_scores(spark, folder)
    target = jobs.gold_readmission_features(spark, folder).select("original_patient_id", model.TARGET)
    rows = scores.join(target, "original_patient_id").filter(F.col("in_test") == 1).dropna().toPandas()
    assert rows["risk_score"].between(0, 1).all() and (rows["original_patient_id"] % 5 == 0).all()
    positive = rows[model.TARGET] == 1
    ranks, n = rows["risk_score"].rank(), positive.sum()
    assert min(n, len(rows) - n) >= 200
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.65
