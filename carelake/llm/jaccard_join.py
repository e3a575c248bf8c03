"""Near-duplicate documents: an exact Jaccard join with signature trees.

A document is the set of its word shingles.  Two documents link when their
sets overlap enough; the result is the component each document is in.

1. Documents with equal sets form a class; one of them stands for it.
2. Classes with an equal min-hash meet in groups.  In each group a signature
   tree finds linked documents.  Documents already known to be in one
   component are not compared, so a group of n copies costs about n tests.
   Large groups are cut into parts; one document of the group is in all parts.
3. Links may still be missing.  Two sets that overlap enough share a shingle
   among the first ones of both in any fixed order.  Shingles that many
   documents hold come last in this order.  Documents that share such a
   shingle and are in different components meet again; trees of their
   signatures give candidates, which are then compared in full.

A tree node holds the OR of its documents' bitmaps, the range of their sizes
and the greatest number of shingles that share a bit.  From these follows the
largest overlap that two nodes' documents can have; a dual traversal from the
roots drops pairs of nodes that cannot hold a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import groups_of, hash_words, mix, whole_text
from carelake.operators.identity import connected_components

_FAN = 16


def shingle_sets(texts: Iterable[str], width: int = 5) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct word shingles of each text.

    Words are runs without ASCII white space, with A-Z in lower case.  A
    shorter text is one shingle; one without words has none.
    """
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    flat = hash_words([w for text in words for w in text])
    odd = mix(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(flat) - width + 1), np.uint64)
    for k in range(width):
        rolled += flat[k : k + len(rolled)] * odd[k]
    rolled, out, at = mix(rolled), [], 0
    for text in words:
        n = len(text)
        if n >= width:
            s = rolled[at : at + n - width + 1]
            s.sort()
            out.append(s[np.r_[True, s[1:] != s[:-1]]])
        else:
            whole = flat[at : at + n] * odd[:n]
            out.append(mix(whole.sum(keepdims=True, dtype=np.uint64), 1 + n) if n else whole)
        at += n
    return out


def bitmap(s: np.ndarray) -> bytes:
    """Signature of a set: one bit for each shingle, some of which coincide.
    There are at least two bits for each shingle, and 2,048 at least."""
    size = 2 << max(10, (len(s) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(s & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


class SignatureTree:
    """Levels of nodes, from the documents up to at most one fan of roots."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((bits[:, 0], sizes))
        self.order = order
        bits, sizes = bits[order], sizes[order].astype(np.int64)
        self.levels = [(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1))]
        while len(self.levels[-1][0]) > _FAN:
            bits, low, high, extra = self.levels[-1]
            at = np.arange(0, len(bits), _FAN)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at),
            ))

    def pairs(self, other: SignatureTree, percent: int, block: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of documents that may link, by a dual traversal.  A tree
        meets itself with each pair once."""
        same = other is self
        top = max(len(self.levels), len(other.levels)) - 1

        def level(tree: SignatureTree, k: int) -> tuple[np.ndarray, ...]:
            return tree.levels[min(k, len(tree.levels) - 1)]

        a, b = np.meshgrid(np.arange(len(level(self, top)[0])), np.arange(len(level(other, top)[0])), indexing="ij")
        waiting = [(top, a.ravel(), b.ravel())]
        while waiting:
            k, a, b = waiting.pop()
            if len(a) > block:
                waiting.extend((k, a[i : i + block], b[i : i + block]) for i in range(0, len(a), block))
                continue
            if same:
                keep = a < b if k == 0 else a <= b
                a, b = a[keep], b[keep]
            bits_a, low_a, high_a, extra_a = (x[a] for x in level(self, k))
            bits_b, low_b, high_b, extra_b = (x[b] for x in level(other, k))
            common = np.bitwise_count(bits_a & bits_b).sum(1) + np.minimum(extra_a, extra_b)
            most = np.minimum(common, np.minimum(high_a, high_b))
            may = (100 + percent) * most >= percent * (low_a + low_b)
            may &= (100 * high_a >= percent * low_b) & (100 * high_b >= percent * low_a)
            a, b = a[may], b[may]
            if k == 0:
                if len(a):
                    yield self.order[a], other.order[b]
                continue
            for i in range(0, len(a), block // _FAN**2):
                down_a, down_b = self._below(a[i : i + block // _FAN**2], k), other._below(b[i : i + block // _FAN**2], k)
                pair = np.broadcast_arrays(down_a[:, :, None], down_b[:, None, :])
                real = (pair[0] >= 0) & (pair[1] >= 0)
                waiting.append((k - 1, pair[0][real], pair[1][real]))

    def _below(self, nodes: np.ndarray, k: int) -> np.ndarray:
        """Children of each node one level down; -1 where there are fewer."""
        if k >= len(self.levels):
            return nodes[:, None]
        children = nodes[:, None] * _FAN + np.arange(_FAN)
        return np.where(children < len(self.levels[k - 1][0]), children, -1)


def candidate_pairs(bitmaps: Sequence[bytes], sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose sets may link.  Sets that link differ at most
    twofold in the length of their bitmaps; the longer one is then folded."""
    width = np.array([len(b) for b in bitmaps])

    def rows(chosen: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join([bitmaps[i] for i in chosen]), np.uint64).reshape(len(chosen), -1)

    for w in np.unique(width):
        equal, double = np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        tree = SignatureTree(rows(equal), sizes[equal])
        for a, b in tree.pairs(tree, percent):
            yield equal[a], equal[b]
        if len(double):
            long = rows(double)
            half = long.shape[1] // 2
            folded = SignatureTree(long[:, :half] | long[:, half:], sizes[double])
            for a, b in tree.pairs(folded, percent):
                yield equal[a], double[b]


def join_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one in its component."""
    root = np.arange(len(sets))

    def test(a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            if root[i] != root[j] and linked(sets[i], sets[j], percent):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low

    rest = np.arange(1, len(sets))
    test(np.zeros_like(rest), rest)
    if (root == 0).all():
        return root
    for a, b in candidate_pairs([bitmap(s) for s in sets], np.array([len(s) for s in sets]), percent):
        apart = root[a] != root[b]
        test(a[apart], b[apart])
    return root


def _profile(width: int, functions: int, common_share: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per document: set size, digest and min-hashes; and the shingles that are
    frequent within a part of the table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [s for k in range(0, len(batch), 500) for s in shingle_sets(batch["content"].iloc[k : k + 500], width)]
            sizes = np.array([len(s) for s in seen], np.int64)
            out = pd.DataFrame({"id": batch["id"], "n": sizes, "digest_a": 0, "digest_b": 0, "least": [[]] * len(batch)})
            full = np.flatnonzero(sizes)
            if len(full):
                flat, at = np.concatenate(seen), np.cumsum(sizes[full]) - sizes[full]
                least = [np.minimum.reduceat(mix(flat, k), at).view(np.int64) for k in range(1, functions + 1)]
                out["least"] = out["least"].astype(object)
                for i, values in zip(full.tolist(), np.column_stack(least)):
                    out.iat[i, 4] = values
                for k, name in enumerate(("digest_a", "digest_b")):
                    out.iloc[full, 2 + k] = np.add.reduceat(mix(flat, 90 + k), at).view(np.int64)
            out["common"], out["times"] = None, None
            if len(out):
                every = np.concatenate(seen)
                every.sort()
                at = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
                times = np.diff(np.r_[at, len(every)])
                often = times >= max(2, common_share / 2 * len(batch))
                out.at[0, "common"], out.at[0, "times"] = every[at[often]].view(np.int64), times[often]
            yield out

    return run


def near_duplicates(
    docs: DataFrame,
    ctx: RunContext,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    width: int = 5,
    functions: int = 3,
    common_share: float = 0.002,
    part: int = 1_000,
) -> DataFrame:
    """Per row: its identifier, ``n_shingles`` and ``component_id``, the
    smallest identifier that links lead to, itself included.

    Null and empty texts and those without words link with nothing.  A row
    with a null identifier links with nothing and has no component.  Rows that
    share an identifier count as one document that has the links of each.
    Further columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("content"))
    schema = "id string, n long, digest_a long, digest_b long, least array<long>, common array<long>, times array<long>"
    # As text, since pandas would turn whole numbers next to a null into inexact ones.
    named = texts.withColumn("id", F.col("id").cast("string"))
    profiles = named.mapInPandas(_profile(width, functions, common_share), schema)
    profiles = ctx.materialize(profiles.withColumn("id", F.col("id").cast("long")), "profiles")

    # Each of these shingles is in common_share / 2 of the documents at least, which bounds their number.
    n_docs = profiles.count()
    often = profiles.filter("common is not null").select(F.explode(F.arrays_zip("common", "times")).alias("x"))
    often = often.groupBy("x.common").agg(F.sum("x.times").alias("n")).filter(F.col("n") >= max(2, common_share / 2 * n_docs))
    common = ctx.spark.sparkContext.broadcast(np.sort(often.select("common").toPandas()["common"].to_numpy(np.int64).view(np.uint64)))

    known = profiles.filter("n > 0 and id is not null").drop("common", "times")
    classes = known.groupBy("n", "digest_a", "digest_b").agg(F.min("id").alias("rep"), F.first("least").alias("least"))
    classes = ctx.materialize(classes, "classes")

    links = _links_by_min_hash(classes, texts, ctx, percent, width, part)
    components = _components(classes.select("rep"), links, ctx)
    classes = ctx.materialize(classes.drop("least").join(components, "rep"), "classes")
    links = _missing_links(classes.select("rep", "component"), texts, common, ctx, percent, width, part)
    merged = _components(classes.select(F.col("component").alias("rep")).distinct(), links, ctx)
    merged = merged.select(F.col("rep").alias("component"), F.col("component").alias("component_id"))
    known = classes.join(merged, "component").select("n", "digest_a", "digest_b", "component_id")
    result = profiles.drop("least", "common", "times").join(known, ["n", "digest_a", "digest_b"], "left")
    return result.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _components(nodes: DataFrame, links: DataFrame, ctx: RunContext) -> DataFrame:
    """(rep, component) of every node; only linked ones take part in the search."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("rep"))
    found = connected_components(ends, links, "rep", ctx.materialize)
    return nodes.join(found, "rep", "left").select("rep", F.coalesce("cluster_id", "rep").alias("component"))


def _links_by_min_hash(classes: DataFrame, texts: DataFrame, ctx: RunContext, percent: int, width: int, part: int) -> DataFrame:
    """Links inside groups of classes that share a min-hash (step 2)."""
    members = classes.select("rep", "n", F.posexplode("least").alias("function", "least"))
    groups = members.groupBy("function", "least").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").alias("total"), F.min("rep").alias("pivot")
    )
    groups = groups.filter("docs > 1").withColumn(
        "parts", F.ceil(F.greatest(F.col("docs") / part, F.col("total") / 1_000_000)).cast("int")
    )
    own = F.array(F.pmod(F.xxhash64("rep", "function"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = members.join(groups, ["function", "least"]).select(
        "rep", "function", "least", F.explode(F.when(F.col("rep") == F.col("pivot"), every).otherwise(own)).alias("part")
    )
    keys = ["function", "least", "part"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_of(batches, keys):
            rep = group["rep"]
            root = join_group(shingle_sets(group["content"], width), percent)
            away = root != np.arange(len(root))
            if away.any():
                yield pd.DataFrame({"src": rep[away], "dst": rep[root[away]]})

    placed = placed.join(texts.withColumnRenamed("id", "rep"), "rep")
    placed = placed.repartition(*keys).sortWithinPartitions(*keys, "rep")
    return ctx.materialize(placed.mapInPandas(find, "src long, dst long"), "links")


def _missing_links(
    classes: DataFrame, texts: DataFrame, common: Broadcast, ctx: RunContext, percent: int, width: int, part: int
) -> DataFrame:
    """Links between documents of different components (step 3)."""
    def first_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often = common.value
        for batch in batches:
            rows = []
            sets = (s for k in range(0, len(batch), 500) for s in shingle_sets(batch["content"].iloc[k : k + 500], width))
            for doc_id, s in zip(batch["id"], sets):
                if not len(s):
                    continue
                late = often[np.minimum(np.searchsorted(often, s), len(often) - 1)] == s if len(often) else np.zeros(len(s), bool)
                first = np.concatenate([s[~late], s[late]])[: len(s) + 1 + (-percent * len(s)) // 100]
                rows.append((doc_id, len(s), first.view(np.int64), bitmap(s)))
            yield pd.DataFrame(rows, columns=["rep", "n", "first", "bits"])

    schema = "rep long, n long, first array<long>, bits binary"
    signed = ctx.materialize(texts.filter("id is not null").mapInPandas(first_shingles, schema), "signatures")
    entries = signed.drop("bits").join(classes, "rep").select("rep", "component", "n", F.explode("first").alias("shingle"))
    same = Window.partitionBy("shingle")
    entries = (
        entries.withColumn("low", F.min("component").over(same))
        .withColumn("high", F.max("component").over(same))
        .filter("low < high")
        .withColumn("docs", F.count(F.lit(1)).over(same))
        .withColumn("who", F.sum(F.xxhash64("rep").bitwiseAND(F.lit(2**40 - 1))).over(same))
    )
    # Shingles of one passage bring the same documents together; one of them is enough.
    entries = entries.groupBy("who", "docs", "rep", "component").agg(F.max("n").alias("n"))
    entries = ctx.materialize(entries, "meetings")

    parts = F.ceil(F.col("docs") / part).cast("int")
    own = F.pmod(F.xxhash64("rep"), parts).cast("int")
    met = entries.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = met.select("who", "docs", "rep", "component", "n", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    keys = ["who", "docs", "a", "b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_of(batches, keys):
            rep, component, own = group["rep"], group["component"], group["own"]
            inside = group["a"][0] == group["b"][0]
            for i, j in candidate_pairs(group["bits"], group["n"], percent):
                apart = (component[i] != component[j]) & (inside | (own[i] != own[j]))
                if apart.any():
                    i, j = i[apart], j[apart]
                    yield pd.DataFrame({"src": np.minimum(rep[i], rep[j]), "dst": np.maximum(rep[i], rep[j])})

    met = met.join(signed.select("rep", "bits"), "rep").repartition(*keys).sortWithinPartitions(*keys)
    pairs = ctx.materialize(met.mapInPandas(compare, "src long, dst long").distinct(), "candidates")

    needed = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    needed = ctx.materialize(texts.join(needed, "id"), "candidate-texts")

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [linked(*shingle_sets(pair, width), percent) for pair in zip(batch["one"], batch["two"])]
            yield batch.loc[ok, ["src", "dst"]]

    both = pairs.join(needed.select(F.col("id").alias("src"), F.col("content").alias("one")), "src")
    both = both.join(needed.select(F.col("id").alias("dst"), F.col("content").alias("two")), "dst")
    found = both.mapInPandas(test, "src long, dst long")
    of = lambda end: classes.select(F.col("rep").alias(end), F.col("component").alias(f"{end}_component"))
    found = found.join(of("src"), "src").join(of("dst"), "dst")
    return ctx.materialize(found.select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")), "links")
