"""Repair the order of speakers in conversations by the cheapest edits.

A repaired conversation is empty or an optional system message followed by
pairs of user and assistant messages.  Rows are kept (cost 0), given another
role (1), deleted (2) or preceded by an inserted empty message (5).  Blank rows
and repeats must be deleted; rows whose text breaks off cost 5 more if they stay.
Of equally cheap lists of edits the one that sorts first wins.

While a conversation is read there are four states: nothing yet, after a
system, a user or an assistant message.  Hirschberg's method finds the path
through them: a vector of four costs runs forward to the middle and one runs
backward to it, their best crossing fixes the middle state, and both halves
are solved alike.  So no table of all rows and states is kept.

Long conversations are cut into blocks that Spark spreads over tasks.  A block
is summed up by its cost from each state to each other; the same search over
these sums gives the states in which each block starts and ends.

Odd input: a null role or text counts as one space; rows without a turn come first; equal
turns are ordered by role and text; a null ``conv_id`` is a conversation like
any other; repeated rows are repeats and go; an empty table gives an empty
result; other columns pass through and are null in inserted rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import without

BLOCK_BITS = 16  # blocks of 65,536 rows

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5

#: State after the next user or assistant message, where one may follow.
_ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# A vector maps (origin, state) to (cost, order): the cheapest edits that lead there
# and their place among the edits of the vector's other entries.
Vector = Mapping[tuple[int, int], tuple[int, int]]
# Steps of a row or block: (from, to, cost, edits), edits being text or their order.
Steps = Sequence[tuple[int, int, int, object]]


def _row_steps(kind: str) -> Steps:
    """``kind``: initial of the role (``x``: another), a capital if the text breaks off; ``d``: must go."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = BROKEN_OFF if kind.isupper() else 0
    for begin in range(4):
        state = begin
        for inserted in range(3):
            ways = [(state, DELETE, "D")]
            if kind != "d":
                ways.append((_ANSWER[state], REROLE + extra, "R"))
                role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind.lower())
                if role == _ANSWER[state] or (role == SYSTEM and state == START):
                    ways.append((role, KEEP + extra, "K"))
            for end, cost, edit in ways:
                way = (cost + INSERT * inserted, "I" * inserted + edit)
                best[begin, end] = min(best.get((begin, end), way), way)
            state = _ANSWER[state]
    return [(begin, end, *way) for (begin, end), way in best.items()]


ROW_STEPS = {kind: _row_steps(kind) for kind in "suaxSUAXd"}


def _ranked(best: dict) -> Vector:
    orders = {order: k for k, order in enumerate(sorted({way[1:] for way in best.values()}))}
    return {key: (way[0], orders[way[1:]]) for key, way in best.items()}


def _forward(vector: Vector, steps: Sequence[Steps]) -> Vector:
    for row in steps:
        best: dict = {}
        for (origin, state), (cost, order) in vector.items():
            for begin, end, more, edits in row:
                if begin == state:
                    way = (cost + more, order, edits)
                    if way < best.get((origin, end), (1 << 62,)):
                        best[origin, end] = way
        vector = _ranked(best)
    return vector


def _backward(vector: Vector, steps: Sequence[Steps]) -> Vector:
    """As ``_forward`` from the end; here the earlier edits decide the order first."""
    for row in reversed(steps):
        best: dict = {}
        for (origin, state), (cost, order) in vector.items():
            for begin, end, more, edits in row:
                if end == state:
                    way = (cost + more, edits, order)
                    if way < best.get((origin, begin), (1 << 62,)):
                        best[origin, begin] = way
        vector = _ranked(best)
    return vector


#: What is still to be inserted at the end of a conversation: nothing, an answer, or both messages.
_END: Vector = {(0, START): (0, 0), (0, ASSISTANT): (0, 0), (0, USER): (INSERT, 1), (0, SYSTEM): (2 * INSERT, 2)}


def _crossing(left: Vector, right: Vector) -> int:
    ways = {s: (c, o) for (_, s), (c, o) in right.items()}
    return min((c + ways[s][0], o, ways[s][1], s) for (_, s), (c, o) in left.items() if s in ways)[3]


def _states(steps: Sequence[Steps], enter: int, leave: int | None) -> list[int]:
    """The state after each of the steps on the best path; ``leave`` None: the conversation ends."""
    if leave is None:
        leave = _crossing(_forward({(0, enter): (0, 0)}, steps), _END)
    if len(steps) < 2:
        return [leave] * len(steps)
    middle = len(steps) // 2
    state = _crossing(_forward({(0, enter): (0, 0)}, steps[:middle]), _backward({(0, leave): (0, 0)}, steps[middle:]))
    return _states(steps[:middle], enter, state) + _states(steps[middle:], state, leave)


@lru_cache(1 << 16)
def _short_edits(kinds: str, enter: int, leave: int | None) -> list[str]:
    """For each row its edits, each followed by the initial of the role that it sets, or ``-``."""
    out, state = [], enter
    for kind, after in zip(kinds, _states([ROW_STEPS[k] for k in kinds], enter, leave)):
        edits = next(e for begin, end, _, e in ROW_STEPS[kind] if (begin, end) == (state, after))
        row = ""
        for edit in edits:
            if edit in "IR":
                state = _ANSWER[state]
                row += edit + ROLES[state][0]
            else:
                row += edit + "-"
        out.append(row)
        state = after
    while leave is None and state in (SYSTEM, USER):
        state = _ANSWER[state]
        out[-1] += "I" + ROLES[state][0]
    return out


def _edits(kinds: str, enter: int, leave: int | None) -> list[str]:
    return (_short_edits if len(kinds) <= 64 else _short_edits.__wrapped__)(kinds, enter, leave)


def _path_through_blocks(sums: Sequence[Sequence]) -> list[list[int | None]]:
    """Where each block of a conversation starts and ends; the last one has no end."""
    steps = [[tuple(step) for step in block] for block in sums]
    states = _states(steps, START, None)
    return [[a, b] for a, b in zip([START, *states], [*states[:-1], None])]


def _block_sum(kinds: str) -> list[tuple[int, int, int, int]]:
    vector = _forward({(s, s): (0, 0) for s in range(4)}, [ROW_STEPS[k] for k in kinds])
    return [(begin, end, cost, order) for (begin, end), (cost, order) in vector.items()]


def repair_conversations(rows: DataFrame, ctx: RunContext, block_bits: int = BLOCK_BITS) -> DataFrame:
    """All rows of (conv_id, turn, role, text) and the inserted ones, with

    * ``position`` and ``step``: their order in the conversation,
    * ``fault``: ``blank``, ``duplicate``, ``truncated`` or null,
    * ``edit``: K(eep), R(erole), D(elete) or I(nsert),
    * ``new_role``: the role after the edit, null if deleted.
    """
    rows = without(rows, "position", "step", "fault", "edit", "new_role")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")})
    # Sorted and stored once; a row's number tells its place also across tasks.
    ordered = rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text")
    ordered = ctx.materialize(ordered.withColumn("position", F.monotonically_increasing_id()), "ordered")

    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    marked = ordered.join(firsts.select("position", F.lit(True).alias("_first")), "position", "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    kinds = marked.withColumn("fault", fault).select("conv_id", "position", "fault", kind.alias("kind"))
    kinds = ctx.materialize(kinds, "kinds")

    in_order = F.array_sort(F.collect_list(F.struct("position", "kind")))
    blocks = kinds.groupBy("conv_id", F.shiftright("position", block_bits).alias("block")).agg(in_order.alias("rows"))
    blocks = blocks.select(
        "conv_id", F.col("rows")[0]["position"].alias("first"), F.array_join("rows.kind", "").alias("kinds"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_blocks"),
    )
    blocks = ctx.materialize(blocks, "blocks")

    sum_up = F.udf(_block_sum, "array<struct<enter:int,leave:int,cost:long,ord:int>>")
    path = F.udf(_path_through_blocks, "array<array<int>>")
    solve = F.udf(_edits, "array<string>")
    parts = blocks.filter("n_blocks > 1").select("conv_id", F.struct("first", sum_up("kinds").alias("sum")).alias("part"))
    parts = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    paths = parts.select(F.explode(F.arrays_zip(F.col("parts.first").alias("first"), path("parts.sum").alias("path"))).alias("p"))
    long_ones = blocks.join(paths.select("p.first", "p.path"), "first").select("first", solve("kinds", F.col("path")[0], F.col("path")[1]).alias("edits"))
    short_ones = blocks.filter("n_blocks = 1").select("first", solve("kinds", F.lit(START), F.lit(None).cast("int")).alias("edits"))
    edits = short_ones.unionByName(long_ones).select("first", F.posexplode("edits").alias("at", "edits"))
    edits = edits.select((F.col("first") + F.col("at")).alias("position"), "edits")

    all_rows = ordered.join(kinds.select("position", "fault"), "position").join(edits, "position")
    steps = F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), F.lit(1))).alias("step", "_edit")
    out = all_rows.select("*", steps).withColumn("edit", F.substring("_edit", 1, 1))
    inserted = F.col("edit") == "I"
    given = {"s": "system", "u": "user", "a": "assistant"}
    set_role = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])[F.substring("_edit", 2, 1)]
    new_role = F.when(F.col("edit") == "K", F.col("role")).otherwise(set_role)
    only_own = [F.when(~inserted, F.col(c)).alias(c) for c in rows.columns if c not in ("conv_id", "text")]
    return out.select(
        "conv_id", *only_own, F.when(inserted, "").otherwise(F.col("text")).alias("text"), "position", "step",
        F.when(~inserted, F.col("fault")).alias("fault"), "edit", new_role.alias("new_role"),
    )


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its gaps, faults, edits, their cost, and a hash of the repaired text.

    Tasks read their conversations in order and row by row, so memory does not
    grow with the length of a conversation.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, out = None, []
        for batch in batches:
            for conv_id, turn, role, text, fault, edit, new_role in batch.itertuples(index=False, name=None):
                if current is None or conv_id != current["conv_id"]:
                    if current is not None:
                        out.append(current)
                    current = dict.fromkeys(counts, 0) | {"conv_id": conv_id, "audit": []}
                    digest, lines, before, last_turn = hashlib.sha256(), 0, None, None
                    current["digest"] = digest
                if edit != "I":
                    if turn is not None:
                        current["gaps"] += max(int(turn) - last_turn - 1, 0) if last_turn is not None else 0
                        last_turn = int(turn)
                    current["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                if fault:
                    current[fault] += 1
                current["audit"].append(edit)
                current["cost"] += price[edit] + (BROKEN_OFF if fault == "truncated" and edit != "D" else 0)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{new_role}:{text}".encode())
                    lines += 1
            if out:
                yield frame(out)
                out = []
        if current is not None:
            yield frame([current])

    def frame(rows: list[dict]) -> pd.DataFrame:
        rows = [r | {"audit": "".join(r["audit"]), "repaired_sha256": r["digest"].hexdigest()} for r in rows]
        return pd.DataFrame(rows)[["conv_id", *counts, "audit", "repaired_sha256"]]

    columns = ["turn", "role", "text", "fault", "edit", "new_role"]
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    # Identifiers and turns pass through pandas as text, which keeps large ones exact beside nulls.
    as_text = ordered.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), F.col("turn").cast("string").alias("turn"), *columns[1:])
    schema = f"conv_id string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    out = as_text.mapInPandas(summarize, schema)
    return out.withColumn("conv_id", F.nullif("conv_id", F.lit("")).cast(id_type))
