"""Empty tables, columns with clashing names, null and very large identifiers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.context import RunContext
from carelake.llm import jobs
from carelake.llm.content_sort import content_groups, drop_equal_texts
from carelake.llm.imatch import compare_with_edits
from carelake.llm.jaccard_join import near_duplicates
from carelake.llm.license_scan import scan_licenses
from carelake.llm.packing import pack_documents
from carelake.llm.personal_data import find_personal_data, mask_personal_data
from carelake.llm.pieces import encode_pieces
from carelake.llm.site_quality import site_quality
from carelake.llm.toxicity import score_toxicity, train_toxicity
from tests.conftest import feed_dir

BIG = 2**60 + 1  # not a whole number as a double
CLASHING = (
    "id content row words kept label n _id _first _keep _size _scores severity toxic p_toxic grade term spans "
    "_spans value host path x p quality sequence_id offset component_id rep keep_id group_size text_sha256 part"
).split()
REPORTS = [
    jobs.term_fingerprints, jobs.toxicity_scores, jobs.license_notices, jobs.site_quality_scores,
    jobs.near_duplicate_components, jobs.packed_sequences, jobs.archived_pages, jobs.personal_data_spans,
    jobs.equal_documents, jobs.piece_round_trip, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "labels"):
        spark.read.parquet(f"{feed_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_empty_tables_give_empty_results(spark, empty_folder, report):
    assert report(spark, empty_folder).collect() == []


@pytest.fixture(scope="module")
def docs(spark):
    """Rows made up for these tests, with columns named like internal ones."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(BIG, text), (BIG + 2, text), (BIG + 4, text + " end"), (None, text), (None, None), (BIG + 6, None), (BIG + 6, "mail a@b.cd"), (BIG + 8, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    table = table.withColumn("lang", F.lit(None).cast("string"))
    return table.withColumns({c: F.when(F.col("doc_id") == BIG, F.lit(BIG)) for c in CLASHING}).coalesce(1)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(BIG, 1, 0), (BIG + 2, 0, 1), (BIG + 4, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")


IDS = sorted([BIG, BIG + 2, BIG + 4, BIG + 6, BIG + 6, BIG + 8, 0, 0])


def ids(df):
    return sorted(r["doc_id"] or 0 for r in df.select("doc_id").collect())


def test_exact_groups(spark, docs):
    ctx = RunContext.for_session(spark, "odd")
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in content_groups(docs, ctx).collect()}
    assert rows == {
        (BIG, BIG, 3, True), (BIG + 2, BIG, 3, False), (None, BIG, 3, False), (BIG + 4, BIG + 4, 1, True),
        (BIG + 6, BIG + 6, 3, True), (None, BIG + 6, 3, False), (BIG + 8, BIG + 6, 3, False), (BIG + 6, BIG + 6, 1, True),
    }
    left = drop_equal_texts(docs, ctx)
    assert left.columns == docs.columns and ids(left) == [BIG, BIG + 4, BIG + 6, BIG + 6]
    assert {r["kept"] for r in left.collect()} == {BIG, None}


def test_exact_groups_across_partitions(spark):
    """Made-up rows: one text fills most partitions, others stand alone or repeat."""
    rows = [(i, "same" if i % 3 else f"text {i % 40}") for i in range(30_000)] + [(10**6 + i, None) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for keep, best in (("smallest", min), ("largest", max)):
            found = content_groups(docs, RunContext.for_session(spark, "odd"), keep=keep).collect()
            want = {i: (best(groups[t or ""]), len(groups[t or ""]), i == best(groups[t or ""])) for i, t in rows}
            assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == want and len(found) == len(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_near_groups(spark, docs):
    found = near_duplicates(docs, RunContext.for_session(spark, "odd")).collect()
    assert {(r["doc_id"], r["component_id"], r["n_shingles"]) for r in found if r["doc_id"]} == {
        (BIG, BIG, 56), (BIG + 2, BIG, 56), (BIG + 4, BIG, 57), (BIG + 6, BIG + 6, 0), (BIG + 6, BIG + 6, 1), (BIG + 8, BIG + 8, 0)
    }
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None, None]


def test_every_row_keeps_its_identifier(spark, docs, labels):
    ctx = RunContext.for_session(spark, "odd")
    tokenizers = os.environ["TOKENIZER_DIR"]
    assert ids(compare_with_edits(docs, ctx)) == IDS
    assert ids(scan_licenses(docs)) == IDS
    assert ids(find_personal_data(docs, ctx)) == IDS
    assert ids(site_quality(docs, labels, ctx)) == IDS
    assert ids(pack_documents(docs, ctx, tokenizers + "/byte_bpe_50k.json")) == IDS
    assert ids(docs.withColumn("pieces", encode_pieces(F.col("text"), tokenizers + "/piece_bpe_32k.model"))) == IDS
    scored = score_toxicity(docs, train_toxicity(docs, labels, ctx))
    assert ids(scored) == IDS and len(set(scored.columns)) == len(scored.columns)
    masked = mask_personal_data(docs, ctx)
    assert ids(masked) == IDS and masked.filter("text = 'mail [EMAIL]' or text = ' [EMAIL]'").count() == 1
