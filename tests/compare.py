"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("patients", "diagnoses", "lab_results", "medications")


def canonical(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    if hasattr(value, "item"):
        return canonical(value.item(), digits)
    return value


def duckdb_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    fixed = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return fixed, floats


def diff(
    spark_result: list[tuple],
    duck_result: list[tuple],
    digits: int = 6,
    midpoint_tolerance: float = 0.0,
    relative_tolerance: float = 0.0,
) -> tuple[Counter, Counter]:
    """Rows only on one side.  With ``midpoint_tolerance``, leftover rows that
    agree on every non-float value and whose floats differ by at most the
    tolerance are paired off (a mean rounded to 2 decimals that lies on a
    midpoint up to float error may round either way)."""
    a = Counter(tuple(canonical(v, digits) for v in r) for r in spark_result)
    b = Counter(tuple(canonical(v, digits) for v in r) for r in duck_result)
    only_a, only_b = a - b, b - a
    def close(x, y) -> bool:
        if x is None or y is None:
            return x is None and y is None
        if x == "nan" or y == "nan":
            return x == y
        return abs(x - y) <= max(midpoint_tolerance + 1e-9, relative_tolerance * max(abs(x), abs(y)))

    if (midpoint_tolerance or relative_tolerance) and only_a and only_b:
        pool: dict[tuple, list[tuple]] = {}
        for row, n in only_b.items():
            pool.setdefault(_split(row)[0], []).extend([row] * n)
        left = Counter()
        for row, n in only_a.items():
            fixed, floats = _split(row)
            for _ in range(n):
                cands = pool.get(fixed, [])
                hit = next(
                    (
                        c
                        for c in cands
                        if all(close(x, y) for x, y in zip(floats, _split(c)[1]))
                    ),
                    None,
                )
                if hit is None:
                    left[row] += 1
                else:
                    cands.remove(hit)
        right = Counter()
        for rows in pool.values():
            for r in rows:
                right[r] += 1
        return left, right
    return only_a, only_b
