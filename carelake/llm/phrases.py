"""Phrases of two to four words that occur together more often than apart.

Every run of one to four words has a fingerprint: a difference of two prefix
polynomials over the hashes of a batch's words (Rabin-Karp), computed by numpy for
all places at once.  Equal fingerprints of a batch are compared word by
word.  Then Spark adds up fingerprints and keeps one place for each.
A second hash of the same words keeps phrases apart that share a fingerprint.
Only for frequent ones the place is looked up and the phrase read from its text.

A phrase is never more frequent than its parts.  So words are
counted first, then pairs of words that may both be frequent, then longer runs
of such pairs.  What may be frequent is looked up in a bitmap of fixed size:
a false hit costs a row in the shuffle and changes no result.

Odd input: null and empty texts have no words; a null language counts as
``und``; repeated rows count as often as they stand there, also with null or
repeated identifiers; an empty table gives an empty result; texts may have any
length; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import hash_words, mix, whole_text

MAX_WORDS = 4
FILTER_BITS = 27  # a bitmap of 16 MB
BATCH_BYTES = 1 << 20

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(32 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), list(b" \t"))
_BASE, _MARK_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so powers can be undone modulo 2**64


class _Codes(dict):
    """Numbers new words in the order in which they are asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class _Runs:
    """The words of a batch of texts, and fingerprints of runs of them."""

    def __init__(self, texts: list[bytes], langs: list[bytes]):
        joined = b"\n".join(texts) + b"\n"
        self.words = joined.translate(_FOLD).split()
        raw = np.frombuffer(joined, np.uint8)
        gap = _IS_GAP[raw]
        starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
        self.piece = np.cumsum(_IS_BREAK[raw])[starts]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.doc = np.searchsorted(ends, starts, side="right")
        self.first = np.searchsorted(self.doc, np.arange(len(texts)))  # each text's first word
        codes = _Codes()
        self.codes = np.fromiter(map(codes.__getitem__, self.words), np.int64, len(self.words))
        self.lang = mix(hash_words(langs))  # else a word that equals its language would cancel it
        self.n_words = np.diff(np.append(self.first, len(self.words)))
        values = hash_words(list(codes))[self.codes]
        self.sums = [self._prefix(values, base) for base in (_BASE, _MARK_BASE)]

    @staticmethod
    def _prefix(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = _powers(base, len(values)), _powers(pow(base, -1, 1 << 64), len(values))
        return np.concatenate([[np.uint64(0)], np.cumsum(values * up[:-1], dtype=np.uint64)]), down

    def hashes(self, n: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and second hash of the ``n`` words from each place on."""
        lang = self.lang[self.doc[at]] if len(at) else np.zeros(0, np.uint64)
        return tuple(mix((s[at + n] - s[at]) * down[at] ^ lang, n) for s, down in self.sums)

    def places(self, n: int) -> np.ndarray:
        """Where ``n`` words stand in one piece of text."""
        at = np.arange(max(len(self.words) - n + 1, 0))
        return at[self.piece[at] == self.piece[at + n - 1]]

    def groups(self, n: int, at: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A place for each different run of words, and how often it occurs."""
        _, one, group, count = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
        words = [self.codes[at + k] for k in range(n)]
        if all((w == w[one][group]).all() for w in words):
            return one, count
        _, one, count = np.unique(np.stack(words + [self.lang[self.doc[at]].view(np.int64)]), axis=1, return_index=True, return_counts=True)
        return one, count


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with about BATCH_BYTES of text; only their texts become Python objects."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(int(np.searchsorted(sizes, done + BATCH_BYTES)), start + 1)
            rows = batch.slice(start, stop - start)
            yield rows, rows.column("text").cast(pa.binary()).to_pylist()
            start = stop


def _in(bitmap: np.ndarray, gram: np.ndarray) -> np.ndarray:
    bit = gram >> np.uint64(64 - FILTER_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(grams: DataFrame) -> np.ndarray:
    """Which values the first FILTER_BITS bits of the fingerprints have."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS) + 1
    rows = grams.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in rows.collect():  # at most 16 MB
        out[(part - 1) * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _counted(docs: DataFrame, lengths: tuple[int, ...], parts: np.ndarray | None, bits: int) -> DataFrame:
    """Runs of the given lengths with their counts, a place for each.

    ``parts`` marks frequent runs that are one word shorter than the first length.
    Length 0 stands for all words of a language.
    """
    shared = None if parts is None else docs.sparkSession.sparkContext.broadcast(parts)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keep = np.uint64((1 << 64) - (1 << (64 - bits)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _blocks(batches):
            runs = _Runs(texts, [x.encode() for x in rows.column("lang").to_pylist()])
            if shared is not None:
                part = lengths[0] - 1
                at = np.arange(max(len(runs.words) - part + 1, 0))
                may = np.append(_in(shared.value, runs.hashes(part, at)[0] & keep), np.zeros(MAX_WORDS, bool))
            for n in lengths:
                if n == 0:
                    doc = np.flatnonzero(runs.n_words)
                    gram, mark = (mix(runs.lang[doc], s) for s in (0, 1))
                    at, counts = np.zeros(len(doc), np.int64), runs.n_words[doc]
                else:
                    at = runs.places(n)
                    if shared is not None:
                        for k in range(n - part + 1):
                            at = at[may[at + k]]
                    one, counts = runs.groups(n, at, runs.hashes(n, at)[0] & keep)
                    at = at[one]
                    gram, mark = runs.hashes(n, at)
                    doc = runs.doc[at]
                    at = at - runs.first[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), n), pa.int32()), pa.array((gram & keep).view(np.int64)), pa.array(mark.view(np.int64)),
                     pa.array(counts, pa.int64()), rows.column("doc_id").take(pa.array(doc)), pa.array(at, pa.int64())],
                    names=["n_words", "gram", "mark", "n", "doc_id", "place"],
                )

    schema = f"n_words int, gram long, mark long, n long, doc_id {id_type}, place long"
    grams = docs.mapInArrow(count, schema)
    # Both first() values come from the same row, as they see rows in the same order.
    return grams.groupBy("n_words", "gram", "mark").agg(
        F.sum("n").alias("n"), F.first("doc_id").alias("doc_id"), F.first("place").alias("place")
    )


def _read_phrases(docs: DataFrame, grams: DataFrame, bits: int) -> DataFrame:
    """The words at each fingerprint's place: (lang, n_words, phrase, n)."""
    wanted = grams.groupBy("doc_id").agg(F.collect_list(F.struct("n_words", "gram", "mark", "n", "place")).alias("grams"))
    found = docs.join(wanted.withColumnRenamed("doc_id", "_doc"), F.col("doc_id").eqNullSafe(F.col("_doc"))).select("doc_id", "lang", "text", "grams")
    keep = np.uint64((1 << 64) - (1 << (64 - bits)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _blocks(batches):
            langs = rows.column("lang").to_pylist()
            runs = _Runs(texts, [x.encode() for x in langs])
            lists = rows.column("grams")
            doc = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
            n_words, gram, mark, n, place = (c.to_numpy() for c in lists.flatten().flatten())
            at = runs.first[doc] + place
            # Rows that share an identifier: the place is in one of them, and the hashes tell in which.
            right = np.zeros(len(at), bool)
            for k in range(MAX_WORDS + 1):
                some = np.flatnonzero((n_words == k) & (place + k <= runs.n_words[doc]))
                if k == 0:
                    right[some] = runs.n_words[doc[some]] > 0
                else:
                    g, m = runs.hashes(k, at[some])
                    right[some] = ((g & keep).view(np.int64) == gram[some]) & (m.view(np.int64) == mark[some])
            some = np.flatnonzero(right)
            phrases = [b" ".join(runs.words[a : a + k]).decode("utf-8", "replace") for a, k in zip(at[some], n_words[some])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[d] for d in doc[some]], pa.string()), pa.array(n_words[some], pa.int32()), pa.array(phrases, pa.string()), pa.array(n[some], pa.int64())],
                names=["lang", "n_words", "phrase", "n"],
            )

    return found.mapInArrow(read, "lang string, n_words int, phrase string, n long").distinct()


def frequent_phrases(docs: DataFrame, ctx: RunContext, min_count: int = 30, fingerprint_bits: int = 64) -> DataFrame:
    """Runs of one to four words that occur at least ``min_count`` times in a
    language, and for each language a row without words that counts all of them.

    Fewer ``fingerprint_bits`` make more runs share one; the result stays the same.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text("text").alias("text"))
    frequent, parts = [], None
    for lengths in ((0, 1), (2,), (3, 4)):
        grams = _counted(docs, lengths, parts, fingerprint_bits).filter((F.col("n") >= min_count) | (F.col("n_words") == 0))
        frequent.append(ctx.materialize(grams, "grams"))
        if lengths[-1] < MAX_WORDS:
            parts = _bitmap(frequent[-1].filter(F.col("n_words") == lengths[-1]))
    return ctx.materialize(_read_phrases(docs, reduce(DataFrame.unionByName, frequent), fingerprint_bits), "phrases")


def _part(first: Column | int, length: Column | int) -> Column:
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.array_join(F.slice("words", as_column(first), as_column(length)), " ")


def collocations(docs: DataFrame, ctx: RunContext, min_count: int = 30, top: int = 2000, fingerprint_bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase with count ``a`` is cut in two; ``l`` and ``r`` count its parts.
    Its score is 2,000,000 a / (l + r), rounded down, at the cut where that is
    least.  A phrase goes if a longer one around it has at least 80 % of its count.
    """
    all_runs = frequent_phrases(docs, ctx, min_count, fingerprint_bits)
    counts = all_runs.filter("n_words > 0").select("lang", "phrase", "n")
    phrases = all_runs.filter("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("tail"))
    for name, out in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(out)), ["lang", name])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.explode(F.expr("""flatten(transform(sequence(2, n_words - 1), n ->
        transform(sequence(1, n_words - n + 1), i -> array_join(slice(words, i, n), ' '))))"""))
    around = phrases.filter("n_words > 2").select("lang", spans.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 80 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = all_runs.filter("n_words = 0").groupBy("lang").agg(F.max("n").alias("n"))
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
