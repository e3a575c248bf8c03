"""Web archives: writing records with Spark, and a reader that salvages.

Records follow WARC 1.1, each in a gzip member of its own, so that damage to
one leaves the others readable.  Spark's text writer stores them, so archives
go to any file system Spark can write and a lost executor leaves no
half-written file behind.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from carelake.llm.text import whole_text

_START = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_END = "\r\n\r\n"


class Record(NamedTuple):
    """A record, or (with type ``gap``) a run of bytes that could not be read."""

    type: str
    offset: int
    size: int
    headers: dict[str, str]
    payload: bytes


def _one_line(value: Column) -> Column:
    """Percent-encode white space and control characters, which end a header."""
    value = F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), "\r", "%0D")
    return F.regexp_replace(F.regexp_replace(value, "\n", "%0A"), r"[\x00-\x20]", "%20")


@F.pandas_udf(BinaryType())
def _member(records: pd.Series) -> pd.Series:
    """Each record as a gzip member without its last byte, which is zero.

    That byte is the highest of the record's size.  From 16 MB on it may differ
    from zero; an empty member then follows.
    """

    def pack(record: bytes) -> bytes:
        data = gzip.compress(record, 6, mtime=0)
        return (data if data[-1] == 0 else data + gzip.compress(b"", mtime=0))[:-1]

    return records.map(pack)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 100,
    records_per_file: int = 2_000,
) -> None:
    """Write one record for each row to archives below ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest identifier becomes a response; the others become revisits
    that refer to it and carry no payload.  Null payloads count as empty; of
    rows that repeat identifier and payload all are responses if they are the
    smallest; a null identifier never is one that others refer to.
    """
    body = whole_text(payload_col)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        _one_line(F.col(url_col)).alias("url"),
        body.alias("body"),
        F.octet_length(body).alias("size"),
        F.sha2(body, 256).alias("digest"),
    )
    long = F.octet_length(body) >= min_revisit_bytes
    first = (
        pages.filter(long)
        .groupBy(F.sha2(body, 256).alias("digest"))
        .agg(F.min(F.col(id_col).cast("long")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    copy = F.col("first").isNotNull() & (~F.col("id").eqNullSafe(F.col("first")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit(_END),
    )
    block = F.when(copy, http).otherwise(F.concat(http, F.col("body")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(copy, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(copy, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first")),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END),
    )
    record = F.concat(head, block, F.lit(_END)).cast("binary")
    (
        rows.join(first, "digest", "left")
        .select(_member(record).cast("string").alias("value"))
        .write.option("lineSep", "\0")  # the last byte of each member
        .option("maxRecordsPerFile", records_per_file)
        .option("compression", "none")
        .text(path)
    )


def _until_damage(member: zlib._Decompress, chunk: bytes) -> tuple[bytes, int]:
    """What a damaged chunk gives up to the damage: a failing call returns
    nothing, so each byte has a call of its own.  If all was unpacked and only
    the checksum after it is wrong, also where the member ends, else 0."""
    plain = bytearray()
    for k in range(len(chunk)):
        try:
            plain += member.decompress(chunk[k : k + 1])
        except zlib.error as error:
            return bytes(plain), k + 5 if "incorrect data check" in str(error) else 0  # four bytes of size follow
    return bytes(plain), 0


def _members(data: bytes, step: int = 1 << 16) -> Iterator[tuple[int, int, bytes]]:
    """(offset, end, bytes) of each gzip member.  A damaged one comes as far as
    it can be read, with 0 for its end."""
    at = data.find(_MEMBER)
    while at >= 0:
        plain, end, member = bytearray(), 0, zlib.decompressobj(31)
        for k in range(at, len(data), step):
            before = member.copy()
            try:
                plain += member.decompress(data[k : k + step])
            except zlib.error:
                rest, stop = _until_damage(before, data[k : k + step])
                plain += rest
                end = min(k + stop, len(data)) if stop else 0
                break
            if member.eof:
                end = min(k + step, len(data)) - len(member.unused_data)
                break
        if end or _START.search(plain):
            yield at, end, bytes(plain)
        at = data.find(_MEMBER, end or at + 1)


def _places(data: bytes, at: int, wanted: list[int], step: int = 1 << 12) -> list[int]:
    """Where in the archive the member that starts at ``at`` has given each of
    these numbers of unpacked bytes; ``wanted`` is in ascending order."""
    member, given, places = zlib.decompressobj(31), 0, []
    for k in range(at, len(data), step):
        before = member.copy()
        try:
            more = len(member.decompress(data[k : k + step]))
        except zlib.error:
            more = None
        if more is not None and given + more < wanted[len(places)]:
            given += more
            continue
        member = before
        for j in range(k, min(k + step, len(data))):
            while given >= wanted[len(places)]:
                places.append(j)
                if len(places) == len(wanted):
                    return places
            try:
                given += len(member.decompress(data[j : j + 1]))
            except zlib.error:
                return places + [j] * (len(wanted) - len(places))
    return places + [len(data)] * (len(wanted) - len(places))


def _salvage_members(data: bytes) -> Iterator[Record]:
    """Records and gaps of an archive with gzip members.  Records have the
    place of their member, gaps the place of the bytes that were lost."""
    bad = 0  # start of the bytes that gave no record yet
    for at, end, plain in _members(data):
        if bad < at:
            yield Record("gap", bad, at - bad, {}, b"")
        found = list(salvage(plain)) if plain else []
        lost = [r for r in found if r.type == "gap"]
        if not end:  # what follows the last whole record is lost up to the next member
            read = max((r.offset + r.size for r in found if r.type != "gap"), default=0)
            lost = [r for r in lost if r.offset < read]
            end = _places(data, at, [read])[0] if read else at
        edges = iter(_places(data, at, [e for r in lost for e in (r.offset, r.offset + r.size)]) if lost else [])
        for r in found:
            if r.type != "gap":
                yield r._replace(offset=at, size=end - at)
        for start, stop in zip(edges, edges):
            yield Record("gap", start, stop - start, {}, b"")
        bad = end
    if bad < len(data):
        yield Record("gap", bad, len(data) - bad, {}, b"")


def _record(data: bytes, at: int) -> tuple[Record, int] | None:
    """The record at this place and where it ends, if it passes all checks."""
    start = _START.match(data, at)
    head = data.find(b"\r\n\r\n", at)
    if not start or head < 0:
        return None
    lines = data[start.end() : head].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = headers.get("content-length", "")
    if not length.isdecimal() or "warc-type" not in headers:
        return None
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    http, _, payload = data[head + 4 : end].partition(b"\r\n\r\n")
    if not headers.get("content-type", "").startswith("application/http"):
        payload = data[head + 4 : end]
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "response" and digest.startswith("sha256:"):
        if hashlib.sha256(payload).hexdigest() != digest[7:]:
            return None
    size = re.search(rb"(?i)content-length: *(\d+)", http)
    headers["payload-length"] = size[1].decode() if size else str(len(payload))
    return Record(headers["warc-type"], at, end + 4 - at, headers, payload), end + 4


def salvage(data: bytes) -> Iterator[Record]:
    """Every readable record of an archive, plain or with gzip members.

    After a failed check the reader looks for the next version line or member
    that starts a valid record and goes on there.  The bytes between come out
    as one record of type ``gap``, so that no loss goes unseen.  A payload
    without a digest is checked by its length only.
    """
    if _MEMBER in data[:3] or (not _START.match(data) and _MEMBER in data and not _START.search(data)):
        yield from _salvage_members(data)
        return
    at = bad = 0
    while at < len(data):
        if found := _record(data, at):
            if bad < at:
                yield Record("gap", bad, at - bad, {}, b"")
            yield found[0]
            at = bad = found[1]
        else:
            later = _START.search(data, at + 1)
            at = later.start() if later else len(data)
    if bad < len(data):
        yield Record("gap", bad, len(data) - bad, {}, b"")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record or gap of the archives below ``path``, with
    its file, place, headers, payload and the payload's SHA-256."""
    schema = """file string, record_type string, offset long, size long, record_id string, url string,
    refers_to string, payload binary, payload_bytes long, payload_digest string"""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in schema.replace("\n", " ").split(",")]
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                out = []
                for r in salvage(data):
                    h, revisit = r.headers, r.type == "revisit"
                    digest = h.get("warc-payload-digest", "")[7:] if revisit else hashlib.sha256(r.payload).hexdigest()
                    size = int(h["payload-length"]) if revisit else len(r.payload)
                    out.append((file, r.type, r.offset, r.size, h.get("warc-record-id"), h.get("warc-target-uri"),
                                h.get("warc-refers-to"), r.payload, size, digest))
                    if len(out) == 500:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                yield pd.DataFrame(out, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(rows, schema)
