"""SentencePiece encoding and decoding with a Viterbi search over batches.

Texts are split before each space, since no piece spans one; long words are also
split between characters that no piece holds side by side.  New words of a
batch are sorted by length, and all words of one length advance together: for
each end position the substrings of every length are hashed, looked up in the
sorted piece keys, and the best way to get there is kept for all words at once.

The model file must be one whose pieces were made by merging pairs.  Its scores
are the order of the merges, so a step of the search is allowed only where no
merge would join the new piece with the one before it.  What is left is the
segmentation that the merges give, and the ids are those of the library.

Odd input: null and empty texts have no ids; repeated rows are encoded alike;
an empty table gives an empty table; texts may have any length, as work and
memory grow with it in proportion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.llm.text import mix, whole_text
from carelake.llm.token_counts import Merges

_SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_REST = np.uint64(44)  # bits of a key below its leading 20
LONG_WORD = 60  # characters; longer words are split further
LONG_PART = 400  # characters; longer parts are searched one by one


class PieceMerges(Merges):
    """Merges of a piece file: any two pieces join if the file holds both together."""

    def __init__(self, names: dict[str, int], scores: dict[str, float], size: int):
        order = {name: k for k, name in enumerate(sorted((n for n in names if len(n) > 1), key=lambda n: -scores[n]))}
        self.never = len(order)
        self.left, self.right, self.made = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.unmade = set()  # pieces that no order of merges leads to
        pairs, ranks = [], []
        for name, rank in order.items():
            last = self._last_merge(name, order)
            if last is None or last[0] not in names or last[1] not in names:
                self.unmade.add(name)
                continue
            number = names[name]
            self.left[number], self.right[number], self.made[number] = names[last[0]], names[last[1]], rank
            for k in range(1, len(name)):
                if name[:k] in names and name[k:] in names:
                    pairs.append(names[name[:k]] << 20 | names[name[k:]])
                    ranks.append(rank)
        by_pair = np.argsort(pairs)
        self.pairs, self.ranks = np.array(pairs)[by_pair], np.array(ranks)[by_pair]
        self.seen, self.answers = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    @staticmethod
    def _last_merge(name: str, order: dict[str, int]) -> list[str] | None:
        """The two parts that are left before the merge that makes a piece."""
        parts = list(name)
        while len(parts) > 2:
            rank, k = min((order.get(parts[k] + parts[k + 1], len(order)), k) for k in range(len(parts) - 1))
            if rank == len(order):
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a model file.

    Characters without a piece become byte pieces.  White space is kept
    as it is, so decoding gives the text back, except that the mark U+2581,
    which stands for a space in pieces, becomes one.
    """

    def __init__(self, model_file: str, most_kept: int = 400_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        names = [model.id_to_piece(i) for i in normal]
        score_of = {name: model.get_score(i) for name, i in zip(names, normal)}
        self.merges = PieceMerges(dict(zip(names, normal)), score_of, len(ids))
        self.pair_apart = lru_cache(1 << 18)(lambda a, b: bool(self.merges.apart(np.array([a]), np.array([b]))[0]))
        self.table = [b""] * len(ids)
        for i, name in zip(normal, names):
            self.table[i] = name.replace(_SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.table[i] = bytes([b])
        self.piece_ids = {name: i for name, i in zip(names, normal) if name not in self.merges.unmade}
        self.longest = max(map(len, self.piece_ids))
        names, normal = list(self.piece_ids), list(self.piece_ids.values())
        self.neighbours = np.unique([ord(a) << 21 | ord(b) for name in names for a, b in zip(name, name[1:])])
        prefixes = [self._prefix_keys(n) for n in names]
        keys = np.array([p[-1] for p in prefixes], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal)[order]
        # By leading bits of a key: the first sorted key with them, or -1, and whether a longer piece begins so.
        leading, first, held = np.unique(self.keys >> _REST, return_index=True, return_counts=True)
        self.first, self.begun, self.most_held = np.full(1 << 20, -1, np.int32), np.zeros(1 << 20, bool), int(held.max())
        self.first[leading] = first
        self.begun[np.array([k for p in prefixes for k in p[:-1]], np.uint64) >> _REST] = True
        self.kept: dict[str, bytes] = {}
        self.most_kept = most_kept

    @staticmethod
    def _prefix_keys(piece: str) -> list[int]:
        """Keys of the piece's first character, first two, and so on."""
        h, out = 0, []
        for c in piece:
            h = (h * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            out.append(h)
        return mix(np.array(out, np.uint64)).tolist()

    def _search(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length."""
        n, size = len(words), len(words[0])
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(n, size)
        code = np.ascontiguousarray(code.T).astype(np.uint64) + np.uint64(1)
        back = np.zeros((size + 1, n), np.int32)
        piece = np.full((size + 1, n), -1, np.int32)

        for start in range(size):
            rows, h = np.arange(n), np.zeros(n, np.uint64)
            for end in range(start + 1, size + 1):
                h = h * _BASE + code[end - 1, rows]
                key = mix(h)
                slot = key >> _REST
                at = self.first[slot]
                maybe = np.flatnonzero(at >= 0)
                at, wanted = at[maybe], key[maybe]
                for _ in range(self.most_held - 1):
                    at = np.minimum(at + (self.keys[at] < wanted), len(self.keys) - 1)
                found = self.keys[at] == wanted
                maybe, at = maybe[found], at[found]
                reached, ids = rows[maybe], self.ids[at]
                allowed = self.merges.apart(piece[start, reached].astype(np.int64), ids)
                # One piece at most is allowed at each end; -1, for no piece, gives way to any.
                reached = reached[allowed]
                piece[end, reached] = np.maximum(piece[end, reached], ids[allowed])
                back[end, reached] = start
                if end == start + 1:
                    back[end, np.delete(rows, maybe)] = start
                longer = self.begun[slot]
                rows, h = rows[longer], h[longer]
                if not len(rows):
                    break
        return self._trace(words, back, piece)

    def _trace(self, words: list[str], back: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """Follow the backpointers of all words at once, from their ends."""
        rows, end = np.arange(len(words)), np.full(len(words), len(words[0]))
        steps, counts = [], np.zeros(len(words), np.int64)
        while end.any():
            steps.append(np.where(end > 0, piece[end, rows], 0))
            counts += end > 0
            end = back[end, rows]
        path = np.array(steps, "<i4").T
        out = [b""] * len(words)
        for count in np.unique(counts).tolist():
            same = np.flatnonzero(counts == count)
            data, width = path[same, :count][:, ::-1].tobytes(), 4 * count
            for k, row in enumerate(same.tolist()):
                out[row] = data[k * width : (k + 1) * width]
        for row in np.flatnonzero((path < 0).any(axis=1)).tolist():
            out[row] = self._with_bytes(words[row], back[:, row], piece[:, row])
        return out

    def _with_bytes(self, word: str, back: np.ndarray, piece: np.ndarray) -> bytes:
        """Ids of a word that has characters without a piece."""
        ids, end = [], len(word)
        while end:
            start = int(back[end])
            if piece[end] >= 0:
                ids.append(int(piece[end]))
            else:
                ids.extend(self.bytes[b] for b in reversed(word[start:end].encode("utf-8", "replace")))
            end = start
        return np.array(ids[::-1], "<i4").tobytes()

    def _search_long(self, word: str) -> bytes:
        """Ids of one long word, found without arrays."""
        back, piece = [0], [-1]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                found = self.piece_ids.get(word[start:end])
                if found is not None and self.pair_apart(piece[start], found):
                    break
            else:
                start, found = end - 1, -1
            back.append(start)
            piece.append(found)
        return self._with_bytes(word, np.array(back), np.array(piece))

    def _apart(self, word: str) -> list[str]:
        """Parts of a word between which no piece can reach."""
        code = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        pairs = code[:-1] << 21 | code[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        cuts = [0, *(np.flatnonzero(self.neighbours[at] != pairs) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: set[str]) -> None:
        long = {w: self._apart(_SPACE + w) for w in words if len(w) > LONG_WORD}
        by_size: dict[int, list[str]] = {}
        for part in {_SPACE + w for w in words if w not in long}.union(*long.values()):
            by_size.setdefault(len(part), []).append(part)
        found: dict[str, bytes] = {}
        for size, same in by_size.items():
            if size > LONG_PART:
                found.update((part, self._search_long(part)) for part in same)
                continue
            for k in range(0, len(same), 20_000):
                some = same[k : k + 20_000]
                found.update(zip(some, self._search(some)))
        for w in words:
            self.kept[w] = b"".join(map(found.__getitem__, long[w])) if w in long else found[_SPACE + w]

    @staticmethod
    def _split(text: str) -> list[str]:
        """Parts of the text without the space before each."""
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " " or _SPACE in text:
            return [p[1:] for p in re.findall(f"{_SPACE}+[^{_SPACE}]*", _SPACE + text.replace(" ", _SPACE))]
        return text.split(" ")

    def encode(self, texts: list[str], together: int = 2000) -> Iterator[np.ndarray]:
        """Ids of each text; new words of ``together`` texts are searched at once."""
        for k in range(0, len(texts), together):
            parts = [self._split(t) for t in texts[k : k + together]]
            wanted = set().union(*parts)
            new = wanted - self.kept.keys()
            if len(self.kept) + len(new) > self.most_kept:
                self.kept.clear()
                new = wanted
            self._learn(new)
            for p in parts:
                yield np.frombuffer(b"".join(map(self.kept.__getitem__, p)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids stand for."""
        return b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _codec(model_file: str) -> PieceCodec:
    """One codec for all tasks that a Python worker runs."""
    return PieceCodec(model_file)


def _parts(batches: Iterator[pd.Series], rows: int = 2000) -> Iterator[list]:
    """Batches in smaller parts, so that few results are held at a time."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.iloc[k : k + rows].tolist()


def encode_pieces(text: Column, model_file: str) -> Column:
    """Array of piece ids of each text; null and empty texts give an empty one."""
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in _parts(batches):
            yield pd.Series(list(_codec(model_file).encode(part)), dtype=object)

    return run(whole_text(text))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Text of each array of piece ids; a null array gives an empty text."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in _parts(batches):
            yield pd.Series([_codec(model_file).decode(np.asarray(x)) for x in part], dtype=object)

    return run(F.coalesce(ids, F.array().cast("array<int>")))


def recode_pieces(text: Column, model_file: str) -> Column:
    """Struct of the piece ``ids`` of each text and the ``text`` they decode to,
    in one pass, so that the ids need not be sent to a second Python worker."""
    @F.pandas_udf("ids array<int>, text string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model_file)
        for part in _parts(batches):
            ids = list(codec.encode(part))
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series([codec.decode(x) for x in ids], dtype=object)})

    return run(whole_text(text))
