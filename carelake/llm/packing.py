"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are tokenised and the longer ones cut.  What fills a sequence by
itself is done; the rest is dealt into blocks of bounded size.  Several
islands evolve packings of each block in separate tasks.  A crossover injects
well-filled sequences of one parent whole into the other, removes the
duplicates this makes, and puts the displaced documents back by best fit.
Between epochs the best packing of each island migrates to the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import whole_text


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary, as little-endian bytes.

    Such a vocabulary splits text before a space that stands between two other
    characters, so the ids of each blank-separated part can be kept and used
    again.  ``tiktoken`` merges ordinary parts; parts with rarer letters and
    texts that hold a special token go to the ``tokenizers`` library.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, vocabulary: str, most_kept: int = 200_000):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        # The vocabulary file writes bytes as printable characters; those that are not follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in t): i for t, i in self.full.get_vocab().items() if t not in self.special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.kept: dict[str, bytes] = {}
        self.most_kept = most_kept

    def _encode(self, part: str) -> bytes:
        if part.isascii() or max(part) < "ɐ":
            ids = self.fast.encode_ordinary(part)
        else:
            ids = self.full.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = text.split(" ")
        if "" in parts:
            return self._encode(text)
        out, kept = [self._encode(parts[0])], self.kept
        for part in parts[1:]:
            ids = kept.get(part)
            if ids is None:
                if len(kept) >= self.most_kept:
                    kept.clear()
                ids = self._encode(" " + part)
                if len(part) < 40:
                    kept[part] = ids
            out.append(ids)
        return b"".join(out)


def token_pieces(
    docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length``
    and ``ids_crc32``.  Only documents of more than ``length`` tokens are cut;
    their first piece takes what is left over from full ones."""
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = ByteBpe(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["content"]):
                ids = encode(text) + end
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % length + 1, 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + length, piece + 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    # Identifiers pass as text, since pandas would turn whole numbers next to a null into inexact ones.
    texts = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), whole_text(text_col).alias("content"))
    return texts.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(sizes: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int]) -> None:
    """Put the items, in this order, each into the fullest bin it fits in;
    open a new bin where none has room.  ``bins`` and ``room`` are updated."""
    limit = int(room[0])
    by_room: dict[int, list[int]] = {}
    mask = 0
    for b in range(1, len(room)):
        if room[b] < limit:
            by_room.setdefault(room[b], []).append(b)
            mask |= 1 << room[b]
    free = [b for b in range(1, len(room)) if room[b] == limit]
    for i in order.tolist():
        size = int(sizes[i])
        fits = mask >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            same = by_room[r]
            b = same.pop()
            if not same:
                mask &= ~(1 << r)
        elif free:
            b, r = free.pop(), limit
        else:
            room.append(limit)
            b, r = len(room) - 1, limit
        bins[i] = b
        room[b] = r = r - size
        by_room.setdefault(r, []).append(b)
        mask |= 1 << r


def fitness(sizes: np.ndarray, bins: np.ndarray, limit: int) -> float:
    """Mean squared fill of the used bins: prefers few and full ones."""
    fill = np.bincount(bins, sizes) / limit
    return float((fill[fill > 0] ** 2).mean())


def crossover(sizes: np.ndarray, mother: np.ndarray, father: np.ndarray, limit: int, rng: np.random.Generator) -> np.ndarray:
    """Inject some of the father's fullest bins into the mother's packing."""
    fill = np.bincount(father, sizes)
    full = np.flatnonzero(fill >= np.quantile(fill[fill > 0], 0.5))
    chosen = np.zeros(len(fill), bool)
    chosen[full[rng.random(len(full)) < 0.3]] = True
    injected = chosen[father]
    broken = np.zeros(mother.max() + 1, bool)
    broken[mother[injected]] = True
    left = ~injected & broken[mother]
    child = np.where(injected, father + len(broken), mother)
    child[left] = 0
    _, packed = np.unique(child[~left], return_inverse=True)
    child[~left] = packed + 1
    room = [limit, *(limit - np.bincount(packed, sizes[~left]).astype(int)).tolist()] if len(packed) else [limit]
    order = np.flatnonzero(left)
    best_fit(sizes, order[np.argsort(-sizes[order], kind="stable")], child, room)
    return child


def evolve(sizes: np.ndarray, elites: list[np.ndarray], limit: int, seed: int, size: int = 4, rounds: int = 8) -> np.ndarray:
    """Best packing after some generations from the elites and new packings;
    bins are numbered from 1."""
    rng = np.random.default_rng(seed)
    population = list(elites)
    while len(population) < size:
        key = -sizes * (1 + 0.1 * len(population) * rng.random(len(sizes)))
        bins = np.zeros(len(sizes), np.int64)
        best_fit(sizes, np.argsort(key, kind="stable"), bins, [limit])
        population.append(bins)
    scores = [fitness(sizes, p, limit) for p in population]
    for _ in range(rounds):
        a, b = rng.choice(len(population), 2, replace=False)
        child = crossover(sizes, population[a], population[b], limit, rng)
        score, worst = fitness(sizes, child, limit), int(np.argmin(scores))
        if score > scores[worst]:
            population[worst], scores[worst] = child, score
    return population[int(np.argmax(scores))]


def pack_documents(
    docs: DataFrame,
    ctx: RunContext,
    vocabulary: str,
    length: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = 2_000,
    islands: int = 3,
    epochs: int = 2,
) -> DataFrame:
    """Pieces of all documents with ``sequence_id`` and ``offset``.

    Null and empty texts are one end token long.  Rows with a null or repeated
    identifier are packed like others.  Further columns are ignored; an empty
    table gives no sequences.  ``vocabulary`` must be readable by the tasks.
    """
    pieces = ctx.materialize(token_pieces(docs, vocabulary, length, end_id, id_col, text_col), "pieces")
    number = F.monotonically_increasing_id()
    whole = pieces.filter(F.col("length") == length).select("*", (number * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    part = pieces.filter(F.col("length") < length)
    blocks = max(1, -(-part.count() // block))
    columns = pieces.columns
    state = (
        part.withColumn("block", F.pmod(F.xxhash64(number), F.lit(blocks)))
        .groupBy("block")
        .agg(F.collect_list(F.struct(*columns)).alias("items"))  # about ``block`` items each
        .withColumn("elites", F.array().cast("array<array<int>>"))
    )
    state = ctx.materialize(state, "packing")

    def epoch(k: int):
        @F.pandas_udf("array<int>")
        def run(block_no: pd.Series, island: pd.Series, sizes: pd.Series, elites: pd.Series) -> pd.Series:
            return pd.Series([
                evolve(np.asarray(s, np.int64), [np.asarray(e, np.int64) for e in old], length, (int(b) * islands + int(i)) * epochs + k)
                for b, i, s, old in zip(block_no, island, sizes, elites)
            ], dtype=object)

        return run

    for k in range(epochs):
        spread = state.select("block", "elites", F.col("items.length").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
        best = spread.repartition("block", "island").select("block", epoch(k)("block", "island", "sizes", "elites").alias("elite"))
        elites = best.groupBy("block").agg(F.collect_list("elite").alias("elites"))
        state = ctx.materialize(state.drop("elites").join(elites, "block"), "packing")

    @F.pandas_udf("bins array<int>, offsets array<long>")
    def settle(sizes: pd.Series, elites: pd.Series) -> pd.DataFrame:
        out = []
        for s, candidates in zip(sizes, elites):
            s = np.asarray(s, np.int64)
            bins = max((np.asarray(e, np.int64) for e in candidates), key=lambda e: fitness(s, e, length))
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(s[order]) - s[order]
            starts = np.r_[True, bins[order][1:] != bins[order][:-1]]
            offsets = np.empty(len(s), np.int64)
            offsets[order] = before - np.maximum.accumulate(np.where(starts, before, 0))
            out.append((bins, offsets))
        return pd.DataFrame(out, columns=["bins", "offsets"], dtype=object)

    settled = state.withColumn("at", settle(F.col("items.length"), F.col("elites")))
    rows = settled.select("block", F.explode(F.arrays_zip("items", F.col("at.bins").alias("bin"), F.col("at.offsets").alias("offset"))).alias("x"))
    packed = rows.select("x.items.*", ((F.col("block") * 2**24 + F.col("x.bin")) * 2).cast("long").alias("sequence_id"), F.col("x.offset"))
    return packed.unionByName(whole).withColumnRenamed("doc_id", id_col)
