"""Phrase mining against a plain count of all runs of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from carelake.context import RunContext
from carelake.llm.phrases import collocations
from tests.conftest import feed_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[k : k + n]) for k in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    around = Counter()
    for (lang, *words), a in found.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                part = (lang, *words[k : k + n])
                around[part] = max(around[part], a)
    best = {}
    for (lang, *words), a in found.items():
        if 100 * around[lang, *words] >= 80 * a:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, total[lang], -score)
        for lang, rows in best.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("bits", [64, 11])
def test_same_phrases_as_a_plain_count(spark, bits):
    docs = spark.read.parquet(feed_dir("sf0.001") + "/documents.parquet").select("doc_id", "lang", "text")
    odd = [  # made up for this test
        (None, None, "one two three four five. " * 9), (None, None, "One\ttwo  three;four" * 7), (7, "en", None), (7, "en", ""),
        (7, None, "a b a b a b a b a b a b a b"), (8, "xx", "solo " * 12), (8, "xx", "solo,é\xa0ü é\xa0ü é\xa0ü é\xa0ü é\xa0ü é\xa0ü é\xa0ü"),
    ]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).repartition(5)
    expected = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 6, 50)
    got = collocations(docs, RunContext.for_session(spark, "phrases"), 6, 50, bits).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations(docs, RunContext.for_session(spark, "phrases")).collect() == []
