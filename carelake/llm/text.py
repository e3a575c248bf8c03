"""Helpers shared by the corpus operators: null-safe text, words, hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII upper case to lower case, other ASCII bytes than letters and digits to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def whole_text(col: str | Column) -> Column:
    """The text as it is; null counts as empty."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.cast("string"), F.lit(""))


def words(text: str) -> list[bytes]:
    """Lower-case words as UTF-8: runs of letters and digits."""
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def hash_words(tokens: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives an independent hash function."""
    h = h + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop input columns whose names an operator is about to add."""
    return df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in names}])


def groups_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of each complete group from a partition sorted by ``keys``.
    Much cheaper than ``applyInPandas`` where most groups have a few rows."""
    held = None
    for batch in batches:
        if batch.empty:
            continue
        new = {c: batch[c].to_numpy() for c in batch.columns}
        rows = new if held is None else {c: np.concatenate([held[c], new[c]]) for c in new}
        changes = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
        start = 0
        for stop in (np.flatnonzero(changes) + 1).tolist():
            yield {c: v[start:stop] for c, v in rows.items()}
            start = stop
        held = {c: v[start:] for c, v in rows.items()}
    if held is not None:
        yield held
