"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before kept, and its decisions take effect:
toxic documents go, one document of each group of equal and of near-equal
texts stays, personal data is masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.content_sort import drop_equal_texts
from carelake.llm.jaccard_join import near_duplicates
from carelake.llm.jobs import tokenizer_file
from carelake.llm.packing import pack_documents
from carelake.llm.personal_data import mask_personal_data
from carelake.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the severity model does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity(docs, labels, RunContext.for_session(spark, "toxicity"))
    return score_toxicity(docs, model).filter(~F.col("toxic")).select(*docs.columns)


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of equal texts."""
    return drop_equal_texts(docs, RunContext.for_session(spark, "equal-documents"))


def drop_near_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each near-duplicate component."""
    groups = near_duplicates(docs, RunContext.for_session(spark, "near-duplicates"))
    gone = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data; n_chars follows the new text."""
    masked = mask_personal_data(docs, RunContext.for_session(spark, "personal-data"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return pack_documents(docs, RunContext.for_session(spark, "packing"), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_near_equal),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again.

    Null and empty texts count as equal, so one of them is left and packed as
    a single end token.  Of repeated rows one stays.  An empty table gives no
    sequences.  Texts may have any length; further columns are kept up to the last stage.
    """
    ctx = RunContext.for_session(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = ctx.materialize(stage(spark, docs, sf_dir), name)
    return docs
