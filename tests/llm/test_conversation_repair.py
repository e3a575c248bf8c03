"""Conversation repairs against a search through all lists of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from carelake.context import RunContext
from carelake.llm.conversation_repair import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def all_ends(rows):
    """Every list of edits that gives a legal conversation: (cost, audit, repaired lines)."""
    found, marks = [], faults(rows)
    for edits in itertools.product(["K", "R", "D", "IK", "IR", "ID", "IIK", "IIR", "IID"], repeat=len(rows)):
        if any(m in ("blank", "duplicate") and e[-1] != "D" for m, e in zip(marks, edits)):
            continue
        for end in ("", "I", "II"):
            initials, lines, cost = "", [], 0
            for (_, role, text), mark, row in [*zip(rows, marks, edits), ((None, "", ""), None, end)]:
                for edit in row:
                    other = "a" if initials[-1:] == "u" else "u"
                    name = {"a": "assistant", "u": "user"}[other]
                    cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit] + (5 if mark == "truncated" and edit in "KR" else 0)
                    if edit != "D":
                        initials += role[:1] if edit == "K" else other
                        lines.append(f"{role}:{text}" if edit == "K" else f"{name}:{text if edit == 'R' else ''}")
            if re.fullmatch("(s?(ua)+)?", initials):
                found.append((cost, "".join(edits) + end, lines))
    return found


def expected(rows):
    rows = sorted(((t, r or " ", x or " ") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks = faults(rows)
    cost, audit, lines = min(all_ends(rows))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(marks.count(m) for m in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    """Made-up rows with all kinds of faults."""
    rnd = random.Random(5)
    texts = ["Yes.", "No!", "And then", " ", "Why?  ", "Ok.", None]
    rows = [
        (k if k else None, rnd.choice([None, 1, 2, 3, 9]), rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rnd.choice(texts))
        for k in range(90) for _ in range(rnd.randint(1, 4))
    ]
    return rows + rows[:3]


@pytest.mark.parametrize("block_bits", [16, 1])
def test_cheapest_edits(spark, conversations, block_bits):
    rows = spark.createDataFrame(conversations, SCHEMA).repartition(7)
    repaired = repair_conversations(rows, RunContext.for_session(spark, "repair"), block_bits)
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repaired).collect()}
    ids = {r[0] for r in conversations}
    assert got.keys() == ids
    short = [i for i in ids if sum(r[0] == i for r in conversations) <= 4]
    assert len(short) > 80
    assert {i: got[i] for i in short} == {i: expected([r for r in conversations if r[0] == i]) for i in short}


def test_long_conversation_gives_the_same_in_any_blocks(spark):
    rnd = random.Random(6)  # made-up turns
    rows = [(1, k, rnd.choice(["user", "assistant", "tool"]), rnd.choice([f"Turn {k}.", f"Turn {k}", "Again."])) for k in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    results = {
        tuple(summarize_repairs(repair_conversations(table, RunContext.for_session(spark, "repair"), bits)).first())
        for bits in (4, 9, 16)
    }
    assert len(results) == 1


def test_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "Hello.", 7, "x")], SCHEMA + ", fault int, extra string")
    got = repair_conversations(rows, RunContext.for_session(spark, "repair")).orderBy("position", "step").collect()
    assert [(r["edit"], r["extra"], r["new_role"]) for r in got] == [("D", "x", None)]
    empty = repair_conversations(spark.createDataFrame([], SCHEMA), RunContext.for_session(spark, "repair"))
    assert summarize_repairs(empty).collect() == []
