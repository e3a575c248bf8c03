"""Exact duplicates by sorting the content.

Spark samples splitters and range-partitions the texts by their leading
characters, digest and identifier, then sorts each partition externally, so
that equal texts lie next to each other.  One pass compares every text in full
with the one before it.  The identifier is part of the range key, so a text
that makes up a third of the table is spread over many partitions; the first
and last rows of the partitions, two for each, tell which runs continue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.context import RunContext
from carelake.llm.text import whole_text


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark rows whose text differs from the row before, and the first and
    last row of the partition."""
    part = TaskContext.get().partitionId()

    def marked(rows: pa.RecordBatch, first: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        marks = {"_first": pa.array(first), "_edge": pa.array(edge), "_part": pa.array(np.full(len(first), part, np.int32))}
        return pa.RecordBatch.from_arrays([*rows.columns, *marks.values()], [*rows.schema.names, *marks])

    before, held = None, None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        text = batch.column("_content")
        first, edge = np.ones(n, bool), np.zeros(n, bool)
        first[0], edge[0] = text[0].as_py() != before, held is None
        first[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        before = text[n - 1].as_py()
        rows = batch.select([c for c in batch.schema.names if c != "_content"])
        if held is not None:
            yield marked(*held)
        if n > 1:
            yield marked(rows[: n - 1], first[: n - 1], edge[: n - 1])
        held = rows[n - 1 :], first[n - 1 :], edge[n - 1 :]
    if held is not None:
        yield marked(*held[:2], np.ones(1, bool))


def _by_content(docs: DataFrame, id_col: str, text_col: str, keep: str, columns: list[str]) -> DataFrame:
    """Rows range-partitioned and sorted so that equal texts are neighbours."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    by_id = F.col("_id").desc_nulls_last() if keep == "largest" else F.col("_id").asc_nulls_last()
    text = whole_text(text_col)
    keyed = docs.select(
        *columns,
        F.col(id_col).alias("_id"),
        text.alias("_content"),
        F.sha2(text, 256).alias("_sha256"),
        F.substring(text, 1, 32).alias("_head"),
    )
    return keyed.repartitionByRange("_head", "_sha256", by_id).sortWithinPartitions(
        "_head", "_sha256", "_content", by_id
    ).drop("_head")


def _sorted_runs(docs: DataFrame, ctx: RunContext, id_col: str, text_col: str, keep: str, columns: list[str]) -> DataFrame:
    ordered = _by_content(docs, id_col, text_col, keep, columns)
    schema = T.StructType([f for f in ordered.schema if f.name != "_content"])
    schema = schema.add("_first", T.BooleanType()).add("_edge", T.BooleanType()).add("_part", T.IntegerType())
    runs = ctx.materialize(ordered.mapInArrow(_mark_runs, schema), "content-runs")
    starts = runs.filter("_edge").groupBy("_sha256").agg(F.min("_part").alias("_start"))
    return runs.join(F.broadcast(starts), "_sha256", "left").withColumn(
        "kept", F.col("_first") & (F.col("_start").isNull() | (F.col("_part") <= F.col("_start")))
    )


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row: the first identifier of its run of equal texts, and the
    run's length in this partition.  Of a run that goes on in the next batch
    only identifiers and digests are held back."""
    part = TaskContext.get().partitionId()

    def counted(held: list[pa.RecordBatch], starts: np.ndarray, opening: bool, closing: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        length = np.diff(np.r_[starts, rows.num_rows])
        run = np.repeat(np.arange(len(starts)), length)
        first = np.zeros(rows.num_rows, bool)
        first[starts] = True
        edge = (run == 0) & opening | (run == len(starts) - 1) & closing
        columns = {
            "_id": rows["_id"], "_sha256": rows["_sha256"], "_keep": rows["_id"].take(pa.array(starts[run])),
            "_size": length[run], "_first": first, "_edge": edge, "_part": np.full(len(run), part, np.int32),
        }
        yield from pa.table(columns).to_batches(max_chunksize=10_000)

    before, held, opening = None, [], True
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        text, rows = batch.column("_content"), batch.select(["_id", "_sha256"])
        first = np.ones(n, bool)
        first[0] = text[0].as_py() != before
        first[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        before, starts = text[n - 1].as_py(), np.flatnonzero(first)
        if len(starts):
            last, earlier = int(starts[-1]), sum(r.num_rows for r in held)
            if earlier + last:
                begun = np.r_[np.zeros(min(earlier, 1), np.int64), starts[:-1] + earlier]
                yield from counted([*held, rows[:last]], begun, opening, False)
                opening = False
            held = [rows[last:]]
        else:
            held.append(rows)
    if held:
        yield from counted(held, np.zeros(1, np.int64), opening, True)


def content_groups(
    docs: DataFrame, ctx: RunContext, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Per row: its identifier, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Of rows with equal text the one with the smallest (or largest) identifier
    is kept.  A null text equals an empty one.  A null identifier is kept only
    if its group has no other; of rows that repeat text and identifier one is
    kept.  Further columns are ignored; an empty table gives an empty result.
    """
    ordered = _by_content(docs, id_col, text_col, keep, [])
    kind = ordered.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, _sha256 string, _keep {kind}, _size long, _first boolean, _edge boolean, _part int"
    runs = ctx.materialize(ordered.mapInArrow(_count_runs, schema), "content-runs")
    # Only the first and last run of a partition can go on in another: two rows for each partition at most.
    across = runs.filter("_edge AND _first").groupBy(F.col("_sha256").alias("_digest")).agg(
        F.min("_part").alias("_start"), F.min_by("_keep", "_part").alias("_keep_all"), F.sum("_size").alias("_size_all")
    )
    joined = runs.join(F.broadcast(across), F.col("_edge") & (F.col("_sha256") == F.col("_digest")), "left")
    inside = F.col("_start").isNull()
    return joined.select(
        F.col("_id").alias(id_col),
        F.when(inside, F.col("_keep")).otherwise(F.col("_keep_all")).alias("keep_id"),
        F.coalesce("_size_all", "_size").alias("group_size"),
        (F.col("_first") & (inside | (F.col("_part") == F.col("_start")))).alias("kept"),
        F.col("_sha256").alias("text_sha256"),
    )


def drop_equal_texts(
    docs: DataFrame, ctx: RunContext, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The rows that ``content_groups`` keeps, with all their columns."""
    names = {c: f"c{k}" for k, c in enumerate(docs.columns)}
    plain = docs.withColumnsRenamed(names)  # no column of the table has a name used here
    runs = _sorted_runs(plain, ctx, names[id_col], names[text_col], keep, plain.columns)
    return runs.filter("kept").select(*[F.col(short).alias(name) for name, short in names.items()])
