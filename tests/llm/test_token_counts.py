"""Token counts of prefixes against the tokenizer library."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.llm.jobs import token_counts, tokenizer_file
from carelake.llm.token_counts import longest_prefix, tokens_in_prefix, truncate_to_tokens, with_token_counts
from tests.conftest import feed_dir

TEXTS = [  # made up for this test
    None, "", " ", "'re they're 'r we'll !!'s 'sofa 'lady", "e\u0301a x\u0302y", "\u0130stanbul \u03a3\u0391\u03a3",
    "a  b\xa0c \u2003\u2003d", "!!<|endoftext|>ing<|startoftext|> <|endof", "\u65e5\u672c\u8a9e\u306e\u30c6, 12345",
    "\u1112\u1161\u11ab\ud55c", "a" * 40 + " " + "_" * 30, "\U0001f469\u200d\U0001f4bb ok", "x" * 600,
    "internationalization of antidisestablishmentarianism",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda texts: [len(r.ids) for r in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_has_the_count_that_encoding_gives(spark, library):
    docs = spark.read.parquet(feed_dir("sf0.001") + "/documents.parquet").orderBy("doc_id").limit(20)
    texts = TEXTS + [r["text"][:500] for r in docs.filter("text is not null").collect()]
    table = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, token_counts int")
    rows = with_token_counts(table, tokenizer_file("word_bpe_49k.json")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, counts = row["text"] or "", row["token_counts"]
        expected = library([text[:k] for k in range(len(text) + 1)])
        assert len(counts) == len(expected)
        assert all(a in (None, b) for a, b in zip(counts, expected)), text
        assert None not in counts or "\u0301" in text or "\u0302" in text or "\u1161" in text


def test_whole_texts(spark, library):
    folder = feed_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    expected = dict(zip(texts, library(list(texts.values()))))
    rows = token_counts(spark, folder).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in rows} == {
        i: (len(t.encode()), expected[i], expected[i] > 2048) for i, t in texts.items()
    }


def test_budgets_need_no_encoding(spark, library):
    text = "The internationalization of words, and then some more of them."
    counted = with_token_counts(spark.createDataFrame([(text,)], "text string"), tokenizer_file("word_bpe_49k.json"))
    counts = F.col("token_counts")
    for budget in (0, 1, 2, 5, 100):
        row = counted.select(longest_prefix(counts, budget), truncate_to_tokens(F.col("text"), counts, budget)).first()
        fits = [k for k in range(len(text) + 1) if library([text[:k]])[0] <= budget]
        assert tuple(row) == (max(fits), text[: max(fits)])
    assert counted.select(tokens_in_prefix(counts, 10), tokens_in_prefix(counts, 999)).first()[:] == (library([text[:10]])[0], None)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_token_counts(empty, tokenizer_file("word_bpe_49k.json")).collect() == []
