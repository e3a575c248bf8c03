"""Person histories against plain Python searches; one person holds a third of
all rows.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.context import RunContext
from carelake.operators.drift import ks_distances
from carelake.operators.intervals import active_on, merged_intervals, next_after
from carelake.operators.ordering import number_within
from carelake.plans.monitoring import LabFenceHistory
from carelake.plans.persons import drugs_at_lab_reading
from carelake.plans.silver import current_messages
from carelake.sources.feeds import read_feed
from tests.conftest import feed_dir

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def stays():
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        start = DAY + dt.timedelta(rnd.randrange(400)) if rnd.random() > 0.05 else None
        end = (start or DAY) + dt.timedelta(rnd.randrange(-3, 12)) if rnd.random() > 0.05 else None
        rows.append((1 if i % 3 == 0 else rnd.randrange(2, 60), i, start, end))
    return rows


@pytest.fixture(scope="module")
def table(spark, stays):
    return spark.createDataFrame(stays, "person int, id long, start date, end date").repartition(6)


def test_next_stay(table, stays):
    got = {r["id"]: (r["next_id"], r["next_start"]) for r in next_after(table, "person", "id", "start", "end").collect()}
    for person, i, _, end in stays:
        later = [(s, j) for p, j, s, _ in stays if p == person and j != i and s and end and s > end]
        assert got.pop(i) == (min(later)[::-1] if later else (None, None))
    assert not got


def test_a_stay_that_ends_before_it_starts_is_not_its_own_successor(spark):
    rows = [(1, 5, DAY, DAY - dt.timedelta(9)), (1, 6, DAY + dt.timedelta(3), None)]
    got = next_after(spark.createDataFrame(rows, "person int, id long, start date, end date"), "person", "id", "start", "end")
    assert {r["id"]: r["next_id"] for r in got.collect()} == {5: 6, 6: None}


def test_merged_intervals(table, stays):
    good = sorted((p, s, e, i) for p, i, s, e in stays if s and e and e >= s)
    expected = []
    for p, s, e, i in good:
        if expected and expected[-1][0] == p and s <= expected[-1][2] + dt.timedelta(1):
            last = expected[-1]
            expected[-1] = (p, last[1], max(last[2], e), last[3] + 1, min(last[4], i))
        else:
            expected.append((p, s, e, 1, i))
    got = merged_intervals(table.filter("end >= start"), "person", "id", "start", "end").orderBy("person", "number").collect()
    assert [(r["person"], r["start"], r["end"], r["n_records"], r["first_id"]) for r in got] == expected
    for a, b in zip(got, got[1:]):
        same = a["person"] == b["person"]
        assert a["next_start"] == (b["start"] if same else None) and b["number"] == (a["number"] + 1 if same else 1)


def test_active_spans_with_open_and_long_ones(spark, table, stays):
    days = sorted({(p, s) for p, _, s, _ in stays if s})
    spans = [(p, i, s, None if i % 5 == 0 else e + dt.timedelta(900 * (i % 7 == 0))) for p, i, s, e in stays if s and e and e >= s]
    got = active_on(
        spark.createDataFrame(days, "person int, day date"), spark.createDataFrame(spans, "person int, id long, start date, end date"), "person", "day"
    )
    expected = {(p, d, i) for p, d in days for q, i, s, e in spans if p == q and s <= d and (e is None or d <= e)}
    rows = [(r["person"], r["day"], r["id"]) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.fixture
def small_partitions_stay(spark):
    """Small shuffle partitions are usually merged, which would leave one task."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_numbering_spreads_a_large_key_over_tasks(spark, small_partitions_stay):
    ctx = RunContext.for_session(spark, "numbering")
    df = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500).alias("k"), F.hash("id").alias("v"), "id").repartition(8)
    sizes = []

    def keep(part, name):
        stored = ctx.materialize(part, name)
        sizes.extend(r["n"] for r in stored.filter("k = 7").groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect())
        return stored

    rows = sorted((r["k"], r["v"], r["id"], r["no"]) for r in number_within(df, "k", ["v", "id"], "no", keep).collect())
    assert len(rows) == 60_000 and len(sizes) > 1
    before = None
    for k, _, _, no in rows:
        assert no == (before[1] + 1 if before and before[0] == k else 1)
        before = (k, no)


def test_numbering_uses_as_many_tasks_as_asked(spark):
    df = spark.range(20_000).select((F.col("id") % 3).alias("k"), "id")
    numbered = number_within(df, "k", ["id"], "no", RunContext.for_session(spark, "numbering").materialize, tasks=30)
    assert len(numbered.inputFiles()) > 20
    assert numbered.filter(F.col("no") != F.floor(F.col("id") / 3) + 1).count() == 0


def test_readings_are_shared_by_as_many_tasks_as_asked(spark):
    day = F.lit("2024-01-05").cast("date")
    stays = spark.range(50).select(F.col("id").alias("original_patient_id"), F.col("id").cast("int").alias("patient_key"))
    labs = spark.range(500).select(F.col("id").alias("lab_id"), (F.col("id") % 50).alias("patient_id"), F.lit("WBC").alias("test_name"), F.date_sub(day, (F.col("id") % 2).cast("int")).alias("test_date"), F.lit(1.0).alias("test_value"))
    drugs = spark.range(50).select("id", F.col("id").alias("patient_id"), F.lit("ASPIRIN").alias("medication_name"), F.date_sub(day, 2).alias("start_date"), day.alias("end_date"))
    rows = drugs_at_lab_reading(stays, labs, drugs, tasks=30)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(patient_key#\d+, test_date#\d+, 30\)", plan), plan
    assert rows.filter("n_prescriptions = 1 AND days_since_start = 2 - lab_id % 2").count() == 500

def test_ks_distance(spark):
    rnd = random.Random(4)
    rows = [(g, rnd.choice([None, *range(12)]) if f < 1 else rnd.gauss(f * len(g), 1)) for g in ("base", "a", "bb") for f in (0, 1) for _ in range(150)]
    rows += [("none", None)]
    df = spark.createDataFrame([(g, float(v) if v is not None else None) for g, v in rows], "g string, v double")
    got = {r["g"]: r for r in ks_distances(df, "g", "base", ["v"], RunContext.for_session(spark, "ks").materialize).collect()}
    values = lambda g: [v for h, v in rows if h == g and v is not None]
    share = lambda vs, x: sum(v <= x for v in vs) / len(vs)
    for g in ("a", "bb"):
        expected = max(abs(share(values("base"), x) - share(values(g), x)) for x in values("base") + values(g))
        assert math.isclose(got[g]["ks_distance"], expected, abs_tol=1e-12) and got[g]["n_group"] == len(values(g))
    assert got["none"]["ks_distance"] is None and got["none"]["n_group"] == 0 and len(got) == 3


def test_lab_fences_by_day(spark):
    ctx = RunContext.for_session(spark, "fences")
    labs = current_messages(read_feed(spark, feed_dir("sf0.01"), "lab_results"), "lab_results")
    day = F.to_date("received_at")
    history = LabFenceHistory(ctx, ctx.path("history"))
    history.add(labs.filter(day < "2024-01-01"))
    first = {tuple(r) for r in history.fences().collect()}
    history.add(labs.filter(day < "2024-06-01"))  # holds stored days too, which are skipped
    history.add(labs)
    history.add(labs)
    rows = history.fences().collect()
    assert first < {tuple(r) for r in rows} and len(rows) == len({(r["test_name"], r["arrival_date"]) for r in rows})

    readings = [(r[0], r[1], r[2]) for r in labs.select("test_name", day, "test_value").filter("test_value is not null").collect()]
    assert {(r["test_name"], r["arrival_date"]) for r in rows} == {r[:2] for r in readings}
    for row in random.Random(1).sample(rows, 150):
        values = sorted(v for name, d, v in readings if name == row["test_name"] and d <= row["arrival_date"])
        assert row["n_values"] == len(values)
        for name, p in (("q1", 0.25), ("q3", 0.75)):
            ranks = [k for k, v in enumerate(values, 1) if v == row[name]]
            want = math.ceil(p * len(values))
            assert min(abs(k - want) for k in ranks) <= 0.01 * len(values)


def test_frequent_diagnosis_sets(spark):
    folder = feed_dir("sf0.001")
    valid = jobs.silver_diagnoses(spark, folder).filter("data_quality_issue is null and diagnosis_code is not null")
    stays = {r[0] for r in jobs.silver_patients(spark, folder).select("original_patient_id").collect()}
    baskets = {}
    for r in valid.collect():
        if r["patient_id"] in stays:
            baskets.setdefault(r["patient_id"], set()).add(r["diagnosis_code"])
    counts = Counter(c for b in baskets.values() for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    n = len(baskets)
    expected = {"|".join(c): (len(c), k) for c, k in counts.items() if len(c) > 1 and 100 * k >= n}
    rows = jobs.frequent_diagnosis_sets(spark, folder).collect()
    assert {r["codes"]: (r["n_codes"], r["n_records"]) for r in rows} == expected
    for r in rows:
        chance = math.prod(counts[(c,)] / n for c in r["codes"].split("|"))
        assert math.isclose(r["support"], r["n_records"] / n) and math.isclose(r["lift"], r["support"] / chance)
