"""Operators checked against brute-force versions on small rows built here,
including NULLs, repeated keys and one group holding a third of all rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.functions.text import normalize_code
from carelake.operators import spread
from carelake.operators.features import conditional_means
from carelake.operators.identity import connected_components, lowest_lower_match, one_edit_candidates
from carelake.operators.latest import latest_per_key
from carelake.operators.ordering import dense_numbering
from carelake.operators.outliers import approx_percentiles, exact_percentiles
from carelake.sources.keyed_table import KeyedTable


def _ctx(spark, name):
    return RunContext.for_session(spark, name)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_dense_numbering_equals_dense_rank(spark):
    rng = random.Random(3)
    alphabet = ["A", "B", "|", "ä", "Z", " ", "é"]
    values = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(400)}
    df = spark.createDataFrame([(v,) for v in values], "v STRING").repartition(7)
    got = dense_numbering(df, "v", "k", _ctx(spark, "dense").materialize)
    expected = df.withColumn("k2", F.dense_rank().over(Window.orderBy("v")))
    mismatches = got.join(expected, "v").filter(F.col("k") != F.col("k2")).count()
    assert mismatches == 0
    assert sorted(r.k for r in got.collect()) == list(range(1, len(values) + 1))


def _brute_percentile(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", None, "c"])
        value = None if rng.random() < 0.05 else float(rng.randint(-20, 200))
        rows.append((group, value))
    rows += [("empty", None), ("empty", None), ("one", 7.5)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = exact_percentiles(df, "g", "v", [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"], _ctx(spark, "pct").materialize)
    result = {r.g: r for r in got.collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(result) == set(groups)
    for g, vals in groups.items():
        r = result[g]
        assert r.n_values == sum(v is not None for v in vals)
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert getattr(r, name) == _brute_percentile(vals, p), (g, name)


def test_approx_percentiles_rank_error(spark):
    rng = random.Random(9)
    rows = [("t", float(rng.randint(0, 100000))) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    r = approx_percentiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"]).first()
    vals = sorted(v for _, v in rows)
    for p, q in [(0.25, r.q1), (0.75, r.q3)]:
        target = math.ceil(p * len(vals))
        ranks = [i + 1 for i, v in enumerate(vals) if v == q]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * len(vals)


def test_one_edit_matches_equal_brute_force(spark):
    rng = random.Random(11)
    names = ["ANNA", "ANN", "ANA", "MARIA", "MAIR", "ZOË", "ZO", "ZOE", "", "BOB", "BOBB", "OBB", "ÄNNA"]
    rows = []
    for i in range(1, 301):
        block = rng.choice(["X", "Y"]) if i % 3 else "X"
        name = rng.choice(names)
        rows.append((i, block, None if rng.random() < 0.05 else name))
    df = spark.createDataFrame(rows, "id LONG, block STRING, name STRING")
    got = {r.id: r.matched_patient_id for r in lowest_lower_match(one_edit_candidates(df, "id", ["block"], "name"), "id").collect()}
    for i, block, name in rows:
        expected = None
        if name is not None:
            lower = [j for j, b, n in rows if j < i and b == block and n is not None and levenshtein(name, n) <= 1]
            expected = min(lower) if lower else None
        assert got.get(i) == expected, (i, name)


def test_connected_components_on_chains(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2), (5, 4), (7, 7), (9, 3)], "src LONG, dst LONG")
    vertices = spark.createDataFrame([(i,) for i in range(1, 11)], "id LONG")
    got = {r.id: r.cluster_id for r in connected_components(vertices, edges, "id", _ctx(spark, "cc").materialize).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 10: 10}


def test_latest_per_key_with_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(500)] + [(2, 5, "a"), (2, 5, "b"), (3, None, "n")]
    df = spark.createDataFrame(rows, "k INT, t INT, v STRING").repartition(5)
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], "t").collect()}
    assert got[1] == (499, "v499") and got[3] == (None, "n")
    assert got[2] in {(5, "a"), (5, "b")}


def test_normalize_code_is_idempotent(spark):
    df = spark.createDataFrame([(c,) for c in ["E11.9", " e11.9", "I-10", "-.", "N18-3", None, "copd"]], "c STRING")
    once = df.select(normalize_code("c").alias("c"))
    twice = once.select(normalize_code("c").alias("c"))
    assert once.collect() == twice.collect()


def test_means_keep_values_beyond_the_decimal_range(spark):
    rows = [(1, "A", 1e30), (1, "A", 3e30), (2, "A", 1.0), (2, "A", 1.01), (2, "B", 1e30), (3, "A", math.inf), (3, "A", 1.0), (4, "A", None)]
    df = spark.createDataFrame(rows, "k long, test string, v double")
    got = {r["k"]: r["a"] for r in df.groupBy("k").agg(*conditional_means("test", "v", [("a", "A")])).collect()}
    assert got == {1: 2e30, 2: 1.01, 3: math.inf, 4: None}


def test_replayed_batch_with_a_null_key_stores_nothing(spark):
    table = KeyedTable(spark, _ctx(spark, "null-keys").path("table"), ["k"], "t")
    batch = spark.createDataFrame([(None, 1, "a"), (2, 1, "b")], "k long, t long, v string")
    assert table.merge(batch)["inserted"] == 2
    replay = table.merge(batch)
    assert (replay["inserted"], replay["updated"]) == (0, 0)
    assert table.versions().count() == 2


def test_latest_rows_are_shuffled_once_as_they_are(spark):
    df = spark.createDataFrame([(1, 5, "new"), (1, 3, "old"), (None, None, "no time")], "k INT, t INT, v STRING")
    latest = latest_per_key(df, ["k"], "t")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "WindowGroupLimit" in plan, plan
    assert {r.k: r.v for r in latest.collect()} == {1: "new", None: "no time"}


def test_more_rows_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    ctx, files = _ctx(spark, "dense-tasks"), {}

    def materialize(df, name):
        stored = ctx.materialize(df, name)
        files[name] = len(stored.inputFiles())
        return stored

    values = spark.range(1000).select(F.format_string("%04d", "id").alias("v"))
    got = dense_numbering(values, "v", "k", materialize).collect()
    assert files["sorted"] >= 40
    assert all(int(r.v) + 1 == r.k for r in got) and len(got) == 1000
