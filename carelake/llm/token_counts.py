"""Token counts at every prefix of a text, by dynamic programming.

``with_token_counts`` adds an array whose element ``i`` is the number of tokens
that the first ``i`` characters have when they are encoded on their own.
Budget questions are then array look-ups: ``tokens_in_prefix``,
``longest_prefix`` and ``truncate_to_tokens`` never encode again.

For pair-merging vocabularies the encoding of a prefix ends with one
certain token, and what stands before it is the encoding of the shorter prefix.
So one pass over a word finds each prefix's last token among the tokens that
end there: the one that no merge would join with the token before it.  Words
repeat, so a worker keeps the counts of those it has seen, and numpy lays them
out over whole batches of texts.

The vocabulary file must drop white space and mark the ends of words, as
``end_of_word_suffix`` does.  Special strings in a text count as one token.

Odd input: a null or empty text has the counts ``[0]``; repeated rows are
counted alike; an empty table gives an empty table; texts may have any length,
as work and memory grow with it in proportion.  Other columns pass through,
except one that has the name of the new column, which is replaced.  Where a prefix would part a
letter from an accent that follows as a character of its own, its element is
null, and no text is cut there.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from carelake.llm.text import whole_text, without

BATCH_BYTES = 4 << 20  # texts laid out together
LONG_WORD = 500  # characters
KNOWN_CHARACTERS = 8 << 20  # in distinct texts between blanks whose counts a worker keeps

_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


class Merges:
    """Tokens by number, and which of them stay apart when they meet."""

    def __init__(self, vocab: list[str], merges: list[tuple[str, str]]):
        number = {token: k for k, token in enumerate(vocab)}
        self.never = len(merges)
        self.left, self.right = np.full(len(vocab), -1), np.full(len(vocab), -1)
        self.made = np.full(len(vocab), -1)  # rank of the merge that makes a token
        pairs = np.array([(number[a], number[b], number[a + b]) for a, b in merges])
        ranks = np.arange(len(merges))
        self.left[pairs[:, 2]], self.right[pairs[:, 2]], self.made[pairs[:, 2]] = pairs[:, 0], pairs[:, 1], ranks
        keys = pairs[:, 0] << 20 | pairs[:, 1]
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], ranks[order]
        self.seen, self.answers = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 20 | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], self.never)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """While two tokens are built up, the last part of one meets the first
        part of the other.  They stay apart unless such a meeting has a merge
        that comes before both parts have gone into larger ones; of equal
        merges the one further left comes first."""
        apart = np.ones(len(left), bool)
        rows, a, a_until = np.arange(len(left)), left, np.full(len(left), self.never)
        while len(rows):
            some, b, b_until = np.arange(len(rows)), right[rows], np.full(len(rows), self.never)
            while len(some):
                rank = self._rank(a[some], b)
                joined = (rank < a_until[some]) & (rank <= b_until) & (rank < self.never)
                apart[rows[some[joined]]] = False
                more = ~joined & (self.made[b] >= 0)
                some, b, b_until = some[more], self.left[b[more]], self.made[b[more]]
            more = apart[rows] & (self.made[a] >= 0)
            rows, a, a_until = rows[more], self.right[a[more]], self.made[a[more]]
        return apart

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_apart`` with a table of fixed size for answers; no token (-1) is apart from any."""
        keys = left << 20 | right
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & (len(self.seen) - 1)
        new = np.flatnonzero((self.seen[slots] != keys) & (left >= 0))
        out = self.answers[slots] | (left < 0)
        if len(new):
            distinct, back = np.unique(keys[new], return_inverse=True)
            answers = self._apart(distinct >> 20, distinct & 0xFFFFF)
            out[new] = answers[back]
            at = (distinct * 0x9E3779B97F4A7C1 >> 20) & (len(self.seen) - 1)
            at, one = np.unique(at, return_index=True)
            self.seen[at], self.answers[at] = distinct[one], answers[one]
        return out


class _Numbers(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class PrefixCounter:
    """Counts for one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        self.normalize = tokenizer.normalizer.normalize_str
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        end, vocab = spec["model"]["end_of_word_suffix"], list(spec["model"]["vocab"])
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.merges = Merges(vocab, [(a, b) for a, b in merges])
        # A tree over reversed tokens: from the last character of a token back to its first.
        nodes: dict[int, int] = {}
        inner, final = [-1], [-1]
        for number, token in enumerate(vocab):
            closed = token.endswith(end) and token != end
            node = 0
            for c in reversed(token.removesuffix(end) if closed else token):
                key = node << 10 | ord(c)
                if (node := nodes.get(key, 0)) == 0:
                    node = nodes[key] = len(inner)
                    inner.append(-1)
                    final.append(-1)
            (final if closed else inner)[node] = number
        self.nodes = nodes
        self.pair_apart = lru_cache(1 << 18)(lambda a, b: bool(self.merges.apart(np.array([a]), np.array([b]))[0]))
        keys = np.fromiter(nodes, np.int64, len(nodes))
        order = np.argsort(keys)
        self.steps, self.targets = keys[order], np.fromiter(nodes.values(), np.int64, len(nodes))[order]
        self.inner, self.final = np.array(inner), np.array(final)
        self.known, self.flat, self.first = _Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def word_counts(self, words: list[str]) -> np.ndarray:
        """For each character of each word, one after the other: the tokens of
        the word's beginning up to it, taken as a word of its own.

        All words advance together by one character a step; the few long ones
        go one after the other, which is faster for them.
        """
        if long := [k for k, w in enumerate(words) if len(w) > LONG_WORD]:
            alone = {k: self._long_word_counts(words[k]) for k in long}
            rest = self.word_counts([w for w in words if len(w) <= LONG_WORD])
            stops = np.cumsum([len(w) if len(w) <= LONG_WORD else 0 for w in words])
            parts, begin = [], 0
            for k, counts in alone.items():
                parts += [rest[begin : stops[k]], counts]
                begin = stops[k]
            return np.concatenate([*parts, rest[begin:]])
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, reach = starts[order], -lengths[order]
        last, count = np.full(len(symbols), -1), np.zeros(len(symbols), np.int32)
        whole = np.zeros(len(symbols), np.int32)
        for step in range(int(lengths.max(initial=0))):
            at = starts[: np.searchsorted(reach, -step)]  # words longer than the step
            stop = at + step
            node, rows = np.zeros(len(at), np.int64), np.arange(len(at))
            for back in range(step + 1):
                keys = node << 10 | symbols[stop[rows] - back]
                where = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
                known = self.steps[where] == keys
                rows, node = rows[known], self.targets[where[known]]
                if not len(rows):
                    break
                before = stop[rows] - back - 1
                first = back == step
                for tokens, counts in ((self.inner, count), (self.final, whole)):
                    token = tokens[node]
                    open_ = np.flatnonzero((token >= 0) & (counts[stop[rows]] == 0))
                    if not first:
                        open_ = open_[self.merges.apart(last[before[open_]], token[open_])]
                    here = stop[rows[open_]]
                    counts[here] = 1 if first else count[before[open_]] + 1
                    if counts is count:
                        last[here] = token[open_]
        return whole


    def _long_word_counts(self, word: str) -> np.ndarray:
        last, count, whole = [-1], [0], [0]
        for stop in range(1, len(word) + 1):
            node, token, n_inner, n_whole = 0, -1, 0, 0
            for start in range(stop - 1, -1, -1):
                node = self.nodes.get(node << 10 | ord(word[start]))
                if node is None or (n_inner and n_whole):
                    break
                inner, final = self.inner[node], self.final[node]
                if inner >= 0 and not n_inner and self.pair_apart(last[start], inner):
                    token, n_inner = inner, count[start] + 1
                if final >= 0 and not n_whole and self.pair_apart(last[start], final):
                    n_whole = count[start] + 1
            last.append(token)
            count.append(n_inner)
            whole.append(n_whole)
        return np.array(whole[1:], np.int32)

    def chunk_counts(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts after each character of each text without blanks, one after
        the other (-1: no cut here), and where each text starts in them."""
        # A part ends with a special string or with its text.
        parts, special = [], []
        if not self.special.search(" ".join(chunks)):
            parts, special = chunks, [0] * len(chunks)
        for chunk in chunks if not parts else []:
            begin = 0
            for match in self.special.finditer(chunk):
                parts.append(chunk[begin : match.end()])
                special.append(match.end() - match.start())
                begin = match.end()
            if begin < len(chunk):
                parts.append(chunk[begin:])
                special.append(0)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        joined = " ".join(parts)
        text = self.normalize(joined)
        if len(text) == len(joined) and unicodedata.is_normalized("NFC", joined) and "İ" not in joined:
            at = np.arange(len(joined))
            stops = at[np.frombuffer(joined.encode("utf-32-le"), np.uint32) != 32]
        else:
            normal, stops, size = [], [], 0
            for part in parts:
                plain = part.isascii() or (unicodedata.is_normalized("NFC", part) and "İ" not in part)
                for piece in [part] if part.isascii() else list(part) if plain else _characters(part):
                    normal.append(self.normalize(piece))
                    if part.isascii():
                        stops += range(size, size + len(piece))
                    else:
                        stops += [-1] * (len(piece) - 1) + [size + len(normal[-1]) - 1]
                    size += len(normal[-1])
                normal.append(" ")
                size += 1
            text, stops = "".join(normal), np.array(stops, np.int64)

        found = self.words(text)
        words = [word for word, _ in found]
        spans = np.array([span for _, span in found], np.int64).reshape(-1, 2)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        whole = self.word_counts(words)
        totals = whole[ends - 1].astype(np.int64)
        for k in [k for k, w in enumerate(words) if len(w) == 3 and w[0] == "'" and w[1].isalpha()]:
            whole[ends[k] - 2] = 2  # the beginning 'r of the word 're is two words
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)  # a word has a symbol per byte
        edges = np.zeros(len(text) + 1, np.int64)
        edges[spans[:, 0]] += 1
        np.subtract.at(edges, spans[:, 1], 1)
        inside = np.cumsum(edges[:-1]) > 0
        # Running count over the whole text; blanks keep the count before them.
        running = np.zeros(len(text), np.int64)
        running[inside] = (whole + np.repeat(np.cumsum(totals) - totals, sizes))[np.cumsum(width[inside]) - 1]
        after = np.concatenate([[0], np.cumsum(totals)])[np.cumsum(np.bincount(spans[:, 1], minlength=len(text) + 1))]
        running[~inside] = after[:-1][~inside]

        counts = np.where(stops < 0, -1, running[stops])
        first = np.cumsum(lengths) - lengths
        part_base = after[np.where(first > 0, stops[first - 1] + 1, 0)]
        counts = np.where(stops < 0, -1, counts - np.repeat(part_base, lengths))
        base = 0
        chunk_first = np.cumsum([0, *map(len, chunks)])
        if any(special):
            for k, size in enumerate(special):
                start, stop = first[k], first[k] + lengths[k]
                if start in chunk_first:
                    base = 0
                if size:
                    counts[stop - 1] = (counts[stop - 1 - size] if lengths[k] > size else 0) + 1
                part = counts[start:stop]
                part[part >= 0] += base
                base = part[-1]
        return counts, chunk_first

    def counts(self, texts: list[bytes]) -> pa.Array:
        """One list per text: its tokens after 0, 1, 2 ... characters."""
        joined = b"".join([b"\n" + t for t in texts])
        if len(self.flat) > KNOWN_CHARACTERS:
            self.known, self.flat, self.first = _Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)
        n_before = len(self.known)
        which = np.fromiter(map(self.known.__getitem__, joined.split()), np.int64)
        if len(self.known) > n_before:
            new = [c.decode("utf-8", "replace") for c in islice(self.known, n_before, None)]
            more, first = self.chunk_counts(new)
            self.first = np.concatenate([self.first, len(self.flat) + first[1:]])
            self.flat = np.concatenate([self.flat, more.astype(np.int32)])
        flat, first = self.flat, self.first
        before = np.concatenate([[0], np.cumsum(flat[first[which + 1] - 1], dtype=np.int64)])

        raw = np.frombuffer(joined, np.uint8)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        is_character = (raw & 0xC0) != 0x80
        offsets = np.concatenate([[0], np.cumsum(is_character)])[starts]
        blank = _BLANK[raw[is_character]]
        opened = np.cumsum(~blank & np.concatenate([[True], blank[:-1]]))  # chunks begun up to each character

        lengths = first[which + 1] - first[which]
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = flat[np.repeat(first[which], lengths) + place]
        values = before[opened - ~blank]
        values[~blank] += inside
        values -= np.repeat(before[opened[offsets[:-1]]], np.diff(offsets))
        missing = np.zeros(len(values), bool)
        missing[~blank] = inside < 0
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32(), mask=missing))


def _characters(text: str) -> list[str]:
    """Letters together with the accents that follow them."""
    out: list[str] = []
    for c in text:
        joins = unicodedata.category(c)[0] == "M" or "\u1160" <= c <= "\u11ff"  # marks, Hangul vowels and finals
        if joins and out:
            out[-1] += c
        else:
            out.append(c)
    return out


@lru_cache(2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BATCH_BYTES together."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text) + 1
        if size >= BATCH_BYTES:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "token_counts") -> DataFrame:
    """Add ``out``: tokens of the text's first 0, 1, 2 ... characters.

    ``tokenizer`` is a vocabulary file that every executor can read.
    """
    docs = without(docs, out)
    schema = StructType(list(docs.schema.fields)).add(out, ArrayType(IntegerType()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()]
            for start, stop in _blocks(texts):
                rows = batch.slice(start, stop - start)
                columns = [*rows.columns[:-1], counter.counts(texts[start:stop])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.withColumn(out, whole_text(text)).mapInArrow(count, schema)


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters; null beyond the text."""
    return F.get(counts, F.lit(n_chars) if isinstance(n_chars, int) else n_chars)


def longest_prefix(counts: Column, budget: int) -> Column:
    """The greatest number of characters that have at most ``budget`` tokens."""
    return F.array_max(F.transform(counts, lambda n, k: F.when(n <= budget, k)))


def truncate_to_tokens(text: Column, counts: Column, budget: int) -> Column:
    """The longest beginning of the text that has at most ``budget`` tokens."""
    return F.substr(whole_text(text), F.lit(1), longest_prefix(counts, budget))
