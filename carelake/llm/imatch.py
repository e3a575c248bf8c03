"""I-Match fingerprints over randomised lexicons.

Terms whose inverse document frequency lies in a chosen band form the lexicon.
A document keeps its lexicon terms, sorts them, and hashes those that fall
into each of several random subsets of the lexicon.  The subsets come in
sizes from an eighth to a thousandth of the lexicon, so that short and long
documents both have subsets in which they hold a few terms.  An edit changes
only the hashes of subsets that hold a changed term.

Every term of the lexicon occurs in at least ``min_share`` of the documents.
So it has at most (mean terms per document) / ``min_share`` terms, whatever
the size of the corpus, and can be sent to all tasks.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import mix, whole_text, words

#: Subset k takes a term with probability 2 ** -RATES[k].
RATES = tuple(3 + k // 8 for k in range(64))

_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = """doc_id string, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary,
near_edited double, near_next double"""


def lexicon_terms(docs: DataFrame, text_col: str = "text", min_share: float = 0.001, max_share: float = 0.03) -> DataFrame:
    """Hashes of the terms that occur in a share of the documents within the
    band: those with an inverse document frequency from log(1/max_share) to
    log(1/min_share)."""
    n = docs.count()
    terms = F.array_distinct(F.split(F.lower(whole_text(text_col)), r"[\x00-/:-`{-\x7F]+"))
    each = docs.select(F.explode(terms).alias("term")).filter("term != ''")
    counts = each.groupBy(F.xxhash64("term").alias("term")).agg(F.count(F.lit(1)).alias("n_docs"))
    return counts.filter((F.col("n_docs") >= min_share * n) & (F.col("n_docs") <= max(1.0, max_share * n)))


def term_hashes(terms: Iterable[bytes]) -> np.ndarray:
    """The hashes that Spark's xxhash64 gives these terms, sorted."""
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, terms, itertools.repeat(42)), np.uint64))


def subset_parts(terms: np.ndarray) -> np.ndarray:
    """What each term (row) adds to the hash of each lexicon subset (column);
    0 where the subset lacks the term."""
    out = np.zeros((len(terms), len(RATES)), np.uint32)
    for k, rate in enumerate(RATES):
        h = mix(terms, k + 1)
        out[:, k] = np.where(h >> np.uint64(64 - rate) == 0, h & np.uint64(0xFFFFFFFF), 0)
    return out


def fingerprint(text: str, lexicon: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """One 16-bit hash per subset of the lexicon, 0 where the text has no term
    in it.  A text without lexicon terms uses all its words; one without words
    is hashed whole.  If no subset holds any of these terms, all of them
    together are hashed for each subset."""
    terms = term_hashes(set(words(text)))
    at = np.searchsorted(lexicon, terms)
    at = at[lexicon[np.minimum(at, len(lexicon) - 1)] == terms] if len(lexicon) else at[:0]
    if len(at):
        terms, chosen = lexicon[at], parts[at]
    else:
        terms = terms if len(terms) else term_hashes([b"\0" + text.encode("utf-8", "replace")])
        chosen = subset_parts(terms)
    if not chosen.any():
        together = np.full(len(RATES), xxhash.xxh3_64_intdigest(terms.tobytes()), np.uint64)
        chosen = mix(together + np.arange(len(RATES), dtype=np.uint64))[None] >> np.uint64(32) | np.uint64(1)
    total = chosen.sum(0, dtype=np.uint32)
    return np.where(chosen.any(0), total % np.uint32(65535) + np.uint32(1), 0).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the subsets in which either text has terms."""
    used = (a != 0) | (b != 0)
    return float(((a == b) & used).sum() / used.sum()) if used.any() else float((a == b).all())


def _compare(make: Callable[[str], np.ndarray], one: tuple, following: tuple) -> tuple:
    """Result row of a document, given the one that follows it."""
    doc_id, text, own = one
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[1][:cut]
    changed = make(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).digest()
    return (doc_id, len(text), digest, own.tobytes(), changed.tobytes(), likeness(own, changed), likeness(own, following[2]))


def compare_with_edits(
    docs: DataFrame,
    ctx: RunContext,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_share: float = 0.001,
    max_share: float = 0.03,
) -> DataFrame:
    """Fingerprint every text and an edited form of it.

    The edited text has its last third replaced by the beginning of the next
    document in descending order of identifier (after the last, the first).
    ``near_edited`` and ``near_next`` give the likeness of the fingerprint to
    those of the edited text and of the next document.  Null texts count as
    empty, null identifiers sort last, rows with equal identifiers are ordered
    by text, and a single row follows itself.  Other columns are ignored.
    """
    rows = lexicon_terms(docs, text_col, min_share, max_share).select("term").toPandas()
    terms = np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))
    lexicon = ctx.spark.sparkContext.broadcast((terms, subset_parts(terms)))

    def make(text: str) -> np.ndarray:
        return fingerprint(text, *lexicon.value)

    def inside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, first = None, True
        columns = [*_COLUMNS, "edge", "edge_text"]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["id"], batch["content"]):
                following = (doc_id, text, make(text))
                if one is not None:
                    out.append((*_compare(make, one, following), 1 if first else 0, one[1] if first else None))
                    first = False
                one = following
            yield pd.DataFrame(out, columns=columns)
        if one is not None:
            edge = (one[0], len(one[1]), None, None, None, None, None, 3 if first else 2, one[1])
            yield pd.DataFrame([edge], columns=columns)

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Finish the last row of each partition with the first of the next."""
        start, waiting = None, None
        for batch in batches:
            out = []
            for doc_id, text, edge in zip(batch["doc_id"], batch["edge_text"], batch["edge"]):
                row = (doc_id, text, make(text))
                start = start or row
                if waiting is not None and edge != 2:
                    out.append(_compare(make, waiting, row))
                    waiting = None
                if edge != 1:
                    waiting = row
            yield pd.DataFrame(out, columns=_COLUMNS)
        if waiting is not None:
            yield pd.DataFrame([_compare(make, waiting, start)], columns=_COLUMNS)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("content"))
    down = F.col("id").desc_nulls_last()
    ordered = ordered.repartitionByRange(down).sortWithinPartitions(down, "content")
    # As text, since pandas would turn whole numbers next to a null into inexact ones.
    ordered = ordered.withColumn("id", F.col("id").cast("string"))
    done = ctx.materialize(
        ordered.mapInPandas(inside, _SCHEMA + ", edge int, edge_text string").withColumn("part", F.spark_partition_id()), "fingerprints"
    )
    # At most two rows for each partition, so one task can hold them.
    edges = done.filter("edge > 0").select("part", "edge", "doc_id", "edge_text").repartition(1).sortWithinPartitions("part", "edge")
    result = done.filter("edge < 2").select(*_COLUMNS).unionByName(edges.mapInPandas(between, _SCHEMA))
    texts = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return result.withColumns({"doc_id": F.col("doc_id").cast("long"), **texts}).withColumnRenamed("doc_id", id_col)
