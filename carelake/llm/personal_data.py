"""Personal data: fixed patterns, and terms that give their owners away.

Patterns find e-mail and IP addresses, card and phone numbers.  Masking these
may not be enough: a term that hardly occurs without such data next to it
still tells the reader what stood there.  Co-occurrence over the corpus
measures this.  The presence of protected data in a document carries
log(1/P(data)) of information; a term next to it reveals
log(P(data|term)/P(data)).  Terms that reveal more than a set share are
removed too, wherever they stand in any text.  Only words within 48 characters
of such data are weighed as terms.  All steps are DataFrame operations.

Work grows in proportion to the length of a text and to its number of matches,
so long address lists are no special case.  Null and empty texts and empty
tables have no spans; repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import whole_text

_LOCAL = "A-Za-z0-9._%+-"
#: Kind and pattern.  A match starts where a run of its characters starts, or
#: right after the match before; possessive loops keep long runs linear.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
_WORD = r"[\p{L}\p{N}]++"
_TERM = r"(?<=[^\p{L}\p{N}])[\p{L}\p{N}]++(?=[^\p{L}\p{N}])"


_CHUNK = 256  # characters
_BLOCK = 64  # array elements


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array of numbers from 0 on.

    Appending to an array copies it, so blocks are run through one by one and
    then raised by what comes before them.
    """
    none = F.array().cast("array<int>")
    last = lambda a: F.coalesce(F.get(a, F.size(a) - 1), F.lit(0))

    def run(a: Column) -> Column:
        return F.aggregate(a, none, lambda done, v: F.concat(done, F.array(combine(last(done), v))))

    def join(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), run(F.transform(blocks, last)))
        raised = F.transform(F.arrays_zip(blocks.alias("block"), before.alias("before")), lambda x: F.transform(x["block"], lambda v: combine(v, x["before"])))
        return F.flatten(F.filter(raised, lambda r: r.isNotNull()))

    def blocks(a: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(a) - 1) / _BLOCK).cast("int"))
        return F.when(F.size(a) == 0, none).otherwise(_bind(F.transform(starts, lambda b: run(F.slice(a, b * _BLOCK + 1, _BLOCK))), join))

    return _bind(values, blocks)


def _chunks(text: Column) -> Column:
    """The text in pieces of equal length, to reach any place without reading what stands before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))


def _between(chunks: Column, start: Column, stop: Column) -> Column:
    """Characters from ``start`` up to ``stop`` of a text in chunks."""
    first = F.floor(start / _CHUNK).cast("int")
    some = F.slice(chunks, first + 1, F.floor(stop / _CHUNK).cast("int") - first + 1)
    return F.substring(F.array_join(some, ""), start - first * _CHUNK + 1, stop - start)


def _located(text: Column, pattern: str) -> Column:
    """All matches with their places, in code points and end exclusive."""
    pieces = F.struct(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def places(x: Column) -> Column:
        lengths = F.transform(x["hit"], lambda h, k: F.length(h) + F.length(F.get(x["gap"], k)))
        ends = _running(lengths, lambda a, b: a + b)
        return F.transform(F.arrays_zip(x["hit"].alias("hit"), ends.alias("end")), lambda s: F.struct(
            (s["end"] - F.length(s["hit"])).alias("start"), s["end"].alias("end"), s["hit"].alias("value")
        ))

    return _bind(pieces, places)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), lambda p: small(F.ltrim(p, F.lit("0"))))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def personal_spans(text: Column, window: int = 48) -> Column:
    """Array of (kind, start, end, value, before, after) for the fixed
    patterns; ``before`` and ``after`` are the text around the match."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>")
    may_have = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
        "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
        "phone": F.contains(text, F.lit("+")),
    }
    def around(x: Column, kind: str) -> Column:
        """The text has a blank before and after it, so places are one higher."""
        return F.transform(x["found"], lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            _between(x["chunks"], F.greatest(s["start"] + 1 - window, F.lit(0)), s["start"] + 1).alias("before"),
            _between(x["chunks"], s["end"] + 1, F.least(s["end"] + 1 + window, x["size"])).alias("after"),
        ))

    def of(kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        with_text = lambda v: _bind(F.struct(v.alias("found"), _chunks(padded).alias("chunks"), F.length(padded).alias("size")), lambda x: around(x, kind))
        spans = _bind(valid, lambda v: F.when(F.size(v) == 0, none).otherwise(with_text(v)))
        return F.when(may_have[kind], spans).otherwise(none)

    return F.concat(*[of(kind) for kind in PATTERNS])


def _nearby_terms(span: Column) -> Column:
    """Whole words around a match in lower case.  A word that goes on into the
    match, or beyond the text around it, is none; nor is a bare number."""
    before = F.concat(span["before"], F.substring(span["value"], 1, 1))
    after = F.concat(F.substring(span["value"], -1, 1), span["after"])
    around = F.concat(*[F.regexp_extract_all(part, F.lit(_TERM), F.lit(0)) for part in (before, after)])
    return F.transform(F.filter(around, lambda w: w.rlike(r"\p{L}")), lambda w: F.lower(w))


def _words(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: F.lower(w)))


def revealing_terms(found: DataFrame, min_disclosure: float = 0.8, min_texts: int = 2) -> DataFrame:
    """Table of the terms that disclose protected data.

    ``found`` has ``row``, ``text`` and the ``spans`` of its patterns.  A term
    must stand next to data in ``min_texts`` different texts: any rare word of
    a single text, however often copied, would seem to disclose its data.  The
    number does not depend on the size of the corpus.
    """
    nearby = F.flatten(F.transform("spans", _nearby_terms))
    near = (
        found.filter(F.size("spans") > 0)
        .select(F.xxhash64("text").alias("digest"), F.explode(F.array_distinct(nearby)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("near"), F.count_distinct("digest").alias("texts"))
        .filter(F.col("texts") >= min_texts)
    )
    whole = found.agg(F.count(F.lit(1)).alias("docs"), F.count(F.when(F.size("spans") > 0, 1)).alias("holders")).first()
    if not whole["holders"] or whole["holders"] == whole["docs"]:
        return near.select("term").filter(F.lit(False))
    everywhere = found.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("all"))
    share = whole["holders"] / whole["docs"]
    told = F.log(F.least(F.lit(1.0), F.col("near") / F.col("all")) / share) / F.log(F.lit(1 / share))
    return near.join(everywhere, "term").filter(told >= min_disclosure).select("term")


def _with_known_terms(found: DataFrame, ctx: RunContext) -> DataFrame:
    """Add ``known``, the revealing terms in each text; null if it has none."""
    terms = ctx.materialize(revealing_terms(found), "revealing-terms")
    held = found.select("row", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
    return found.join(held.groupBy("row").agg(F.collect_list("term").alias("known")), "row", "left")


def _replaced(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """The text with ``label(span, begin)`` for each span, ordered by start.
    ``begin`` is where the span starts or, if later, the spans before it end."""

    def build(x: Column) -> Column:
        def piece(s: Column, k: Column) -> Column:
            done = F.when(k == 0, 0).otherwise(F.get(x["reach"], k - 1))
            begin = F.greatest(s["start"], done)
            return F.concat(_between(x["chunks"], done, begin), label(s, begin))

        end = F.get(x["reach"], F.size(x["reach"]) - 1)
        return F.concat(F.array_join(F.transform(x["spans"], piece), ""), _between(x["chunks"], end, x["size"]))

    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    bound = F.struct(spans.alias("spans"), reach.alias("reach"), _chunks(text).alias("chunks"), F.length(text).alias("size"))
    return F.when(F.size(spans) == 0, text).otherwise(_bind(bound, build))


def _with_terms(text: Column, spans: Column, known: Column) -> Column:
    """Add every place of the known terms outside the spans, and order all by place."""
    plain = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    covered = _replaced(text, ordered, lambda s, begin: F.repeat(F.lit("\x00"), F.greatest(s["end"] - begin, F.lit(0))))
    places = F.filter(_located(covered, _WORD), lambda t: F.array_contains(known, F.lower(t["value"])))
    terms = F.transform(places, lambda t: F.struct(t["start"].alias("start"), F.lit("term").alias("kind"), t["end"].alias("end")))
    plain = F.when(known.isNull(), plain).otherwise(F.concat(plain, terms))
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]).cast("int")
    keyed = F.transform(plain, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(keyed)


def find_personal_data(docs: DataFrame, ctx: RunContext, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its identifier and ``spans``, the array of (start, rank, end,
    kind) of all personal data and revealing terms, ordered by place.

    Null and empty texts have no spans.  Rows with one identifier are searched
    each by itself; further columns are ignored.
    """
    text = whole_text(text_col)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"), personal_spans(text).alias("spans")
    )
    found = _with_known_terms(ctx.materialize(found, "personal-spans"), ctx)
    return found.select(F.col("id").alias(id_col), _with_terms(F.col("text"), F.col("spans"), F.col("known")).alias("spans"))


def mask_personal_data(docs: DataFrame, ctx: RunContext, text_col: str = "text") -> DataFrame:
    """All rows and columns, with each span of the text replaced by its kind
    in brackets ([EMAIL]) and revealing terms removed.  Null stays null."""
    text = whole_text(text_col)
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), personal_spans(text).alias("spans"))
    found = ctx.materialize(found, "personal-spans").withColumn("text", whole_text(F.col("doc")[text_col]))
    found = _with_known_terms(found, ctx)
    # A column of its own, so that the terms are not searched again for each use.
    found = found.select("doc", "text", _with_terms(F.col("text"), F.col("spans"), F.col("known")).alias("spans"))
    # A span that starts inside another one goes with it.
    label = lambda s, begin: F.when((s["kind"] == "term") | (s["start"] < begin), "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    masked = F.when(F.size("spans") > 0, _replaced(F.col("text"), F.col("spans"), label)).otherwise(F.col("doc")[text_col])
    return found.select(F.col("doc").withField(text_col, masked).alias("doc")).select("doc.*")
