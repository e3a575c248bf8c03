"""Runnable corpus reports: each takes a Spark session and a folder with the
tables ``documents``, ``labels`` and ``pages``, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.content_sort import content_groups
from carelake.llm.imatch import compare_with_edits
from carelake.llm.jaccard_join import near_duplicates
from carelake.llm.license_scan import scan_licenses
from carelake.llm.packing import pack_documents
from carelake.llm.personal_data import PATTERNS, find_personal_data
from carelake.llm.phrases import collocations
from carelake.llm.pieces import recode_pieces
from carelake.llm.site_quality import site_quality
from carelake.llm.text import whole_text
from carelake.llm.token_counts import with_token_counts
from carelake.llm.toxicity import score_toxicity, train_toxicity
from carelake.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def term_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with likenesses."""
    return compare_with_edits(_table(spark, folder, "documents"), RunContext.for_session(spark, "fingerprints"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, from a model fitted on labelled ones."""
    docs = _table(spark, folder, "documents")
    model = train_toxicity(docs, _table(spark, folder, "labels"), RunContext.for_session(spark, "toxicity"))
    return score_toxicity(docs.select("doc_id", "text"), model).drop("text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as host and its language as path."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return site_quality(docs, labels, RunContext.for_session(spark, "site-quality"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(_table(spark, folder, "documents"), RunContext.for_session(spark, "near-duplicates"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1,024."""
    ctx = RunContext.for_session(spark, "packing")
    return pack_documents(_table(spark, folder, "documents"), ctx, tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and list what is read back."""
    path = RunContext.for_session(spark, "archives").path("warc")
    write_archives(_table(spark, folder, "pages"), path)
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"), RunContext.for_session(spark, "personal-data"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text; the largest identifier stays."""
    docs = _table(spark, folder, "documents")
    return content_groups(docs, RunContext.for_session(spark, "equal-documents"), keep="largest")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to pieces and decode it again."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", whole_text("text").alias("text"))
    coded = docs.withColumn("coded", recode_pieces(F.col("text"), model))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_pieces"), F.xxhash64("coded.ids").alias("ids_hash"),
        (F.col("coded.text") == F.col("text")).alias("same_text"),
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    n_tokens = F.element_at("token_counts", -1).cast("long")
    return counted.select(
        "doc_id", F.octet_length(whole_text("text")).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"), RunContext.for_session(spark, "phrases"))
