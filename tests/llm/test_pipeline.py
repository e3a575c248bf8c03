"""Which rows and texts each stage of the corpus pipeline leaves."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.context import RunContext
from corpus_pipeline import STAGES
from tests.conftest import feed_dir

FIRST = 10**7
BASE = " ".join(f"harbour{i} lantern{i * 7 % 90}" for i in range(60))
PLANTED = [  # made up for this test; the addresses are not real
    (FIRST, BASE), (FIRST + 1, BASE), (FIRST + 2, BASE),
    (FIRST + 3, BASE.replace("harbour30", "quay")), (FIRST + 4, BASE + " and one more line"),
    (FIRST + 5, " ".join(f"orchard{i}" for i in range(50)) + " write to nobody.here@mail.example or +49 30 1234567 89"),
    (FIRST + 6, None), (FIRST + 7, ""), (FIRST + 8, "short clean text"),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents and what each stage left, by stage name."""
    folder = str(tmp_path_factory.mktemp("pipeline"))
    source = feed_dir("sf0.01")
    docs = spark.read.parquet(source + "/documents.parquet")
    planted = spark.createDataFrame(PLANTED, "doc_id long, text string").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    docs.unionByName(planted, allowMissingColumns=True).write.parquet(folder + "/documents.parquet")
    spark.read.parquet(source + "/labels.parquet").write.parquet(folder + "/labels.parquet")
    ctx = RunContext.for_session(spark, "stages")
    kept = {"documents": spark.read.parquet(folder + "/documents.parquet")}
    docs = kept["documents"]
    for name, stage in STAGES:
        docs = kept[name] = ctx.materialize(stage(spark, docs, folder), name)
    return kept


def texts(df):
    rows = df.select("doc_id", "text").collect()
    found = {r["doc_id"]: r["text"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_but_the_last_keep_the_columns(stages):
    for name, _ in STAGES[:-1]:
        assert stages[name].schema.names == stages["documents"].schema.names


def test_toxic_documents_go_and_clean_ones_stay(spark, stages):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(feed_dir("sf0.01") + "/labels.parquet").collect()}
    before, after = texts(stages["documents"]), texts(stages["toxicity"])
    assert all(before[i] == t for i, t in after.items()) and {i for i, _ in PLANTED} <= after.keys()
    toxic = [i for i in before if labels.get(i) == 1]
    clean = [i for i in before if labels.get(i) == 0]
    # Some labelled documents hold no word that others share; nothing can be learnt from those.
    words = {i: set(re.findall(r"\w+", (before[i] or "").lower())) for i in [*toxic, *clean]}
    shared = Counter(w for i in toxic for w in words[i])
    typical = {w for w, n in shared.items() if n >= 5} - set().union(*[words[i] for i in clean])
    telling = [i for i in toxic if words[i] & typical]
    assert len(telling) > 0.5 * len(toxic) and not after.keys() & set(telling)
    assert sum(i not in after for i in clean) <= 0.01 * len(clean)


def test_one_of_equal_texts_stays(stages):
    before, after = texts(stages["toxicity"]), texts(stages["exact_dedup"])
    first = {}
    for i in sorted(before):
        first.setdefault(before[i] or "", i)
    assert after == {i: before[i] for i in first.values()}


def test_one_of_near_equal_texts_stays(stages):
    before, after = texts(stages["exact_dedup"]), texts(stages["near_dedup"])
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in before.items():
        w = (t or "").encode().translate(lower).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root, order = {i: i for i in before}, sorted(before, key=lambda i: len(sets[i]))
    for k, a in enumerate(order):
        for b in order[k + 1 :]:
            if 80 * len(sets[b]) > 100 * len(sets[a]):
                break
            if sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {x: low if r == high else r for x, r in root.items()}
    assert after == {i: before[i] for i in before if root[i] == i}
    assert FIRST in after and not {FIRST + 3, FIRST + 4} & after.keys()


def test_personal_data_is_masked(stages):
    before, after = texts(stages["near_dedup"]), texts(stages["personal_data"])
    assert before.keys() == after.keys()
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert any(email.search(t or "") for t in before.values()) and not any(email.search(t or "") for t in after.values())
    assert "[EMAIL]" in after[FIRST + 5] and "[PHONE]" in after[FIRST + 5] and "orchard7 " in after[FIRST + 5]
    assert after[FIRST] == BASE and after[FIRST + 8] == "short clean text"
    assert stages["personal_data"].filter("n_chars != length(text)").count() == 0


def test_every_kept_document_is_packed(stages):
    pieces = stages["packing"].select("doc_id", "sequence_id", "length").collect()
    assert {r["doc_id"] for r in pieces} == texts(stages["personal_data"]).keys()
    fill = {}
    for r in pieces:
        fill[r["sequence_id"]] = fill.get(r["sequence_id"], 0) + r["length"]
    assert max(fill.values()) <= 1024
