"""Corpus reports against plain Python versions, on stored and odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm import jobs
from carelake.llm.personal_data import find_personal_data, mask_personal_data
from carelake.llm.toxicity import score_toxicity, train_toxicity
from tests.conftest import feed_dir

ODD_TEXTS = [  # made up for these tests
    (10, None), (11, ""), (12, " \n\t "), (13, "word"), (14, "Same text, twice"), (15, "Same text, twice"),
    (16, "MIT  License and the mit-license, Apache\nLicense; general public license general public license"),
    (17, "mail a.b@c.de. x@y.z_d@e.f 10.0.0.256 1.2.3.4.5.6.7.8 4111 1111 1111 1111 +49 (30) 1234567 9"),
    (18, "a" * 30_000), (19, "1 " * 5_000), (20, "@" * 500 + "." * 500), (21, "É é İ ſ K \U0001f600 ▁ x"),
    (22, " ".join(f"w{i}" for i in range(40))), (23, " ".join(f"w{i}" for i in range(41))),
    (24, " ".join(f"w{i}" for i in range(3000))), (25, "<|endoftext|> in a text"), (26, "  two  spaces \r\n"),
    (27, "Licensed under CC BY-NC 4.0. All of it."),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest documents and pages with the odd rows added."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(feed_dir("sf0.001") + "/documents.parquet")
    odd = spark.createDataFrame([(i + 10**6, t) for i, t in ODD_TEXTS], "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).repartition(5).write.parquet(path + "/documents.parquet")
    pages = spark.read.parquet(feed_dir("sf0.001") + "/pages.parquet").select("page_id", "url", "html")
    more = [(10**6 + i, "http://x/\r\ny z", h) for i, h in enumerate([None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "a\r\n\r\nWARC/1.1\r\n" * 9])]
    pages.unionByName(spark.createDataFrame(more, "page_id long, url string, html string")).write.parquet(path + "/pages.parquet")
    spark.read.parquet(feed_dir("sf0.001") + "/labels.parquet").write.parquet(path + "/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def result(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_equal_documents(spark, folder, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    got = result(jobs.equal_documents(spark, folder))
    assert got == {
        i: {"doc_id": i, "keep_id": max(groups[t]), "group_size": len(groups[t]), "kept": i == max(groups[t]),
            "text_sha256": hashlib.sha256(t.encode()).hexdigest()}
        for i, t in texts.items()
    }


def test_term_fingerprints(spark, folder, texts):
    got = result(jobs.term_fingerprints(spark, folder))
    order = sorted(texts, reverse=True)
    assert got.keys() == texts.keys()
    by_text = {}
    for i, following in zip(order, order[1:] + order[:1]):
        t, r = texts[i], got[i]
        cut = len(t) // 3
        edited = t[: len(t) - cut] + texts[following][:cut]
        assert r["n_chars"] == len(t) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(t, r["fingerprint"]) == r["fingerprint"]
        assert by_text.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    rows = [got[i] for i in order if len(texts[i]) > 300]
    assert np.mean([r["near_edited"] for r in rows]) > 5 * np.mean([r["near_next"] for r in rows])


def test_license_notices(spark, folder, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    got = result(jobs.license_notices(spark, folder))
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(lower))
        hits = sorted((k, label) for p, label in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p)
        r = got[i]
        places = [k for k, _ in hits] or [None]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(w), len(hits), places[0], places[-1])
        assert r["base_labels"] == ",".join(sorted({x for _, x in hits}))
        assert {x for _, x in hits} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert got[10**6 + 27]["labels"] == "cc-by-nc" and got[10**6 + 27]["score"] == 1


def test_near_duplicate_components(spark, folder, texts):
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = t.encode().translate(lower).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = result(jobs.near_duplicate_components(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in texts}


def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json").encode
    rows = [r.asDict() for r in jobs.packed_sequences(spark, folder).collect()]
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    total = 0
    for i, t in texts.items():
        ids, at = [*encode(t, add_special_tokens=False).ids, 2], 0
        total += len(ids)
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            part = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, zlib.crc32(part))
            assert r["length"] == 1024 or k == 0
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.1 * total / 1024 + 2


def test_archived_pages(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(folder + "/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = result(jobs.archived_pages(spark, folder), "page_id")
    for i, data in pages.items():
        again = len(data) >= 100 and first[data] != i
        assert got[i] == {
            "page_id": i, "payload_bytes": len(data), "payload_digest": hashlib.sha256(data).hexdigest(),
            "record_type": "revisit" if again else "response", "refers_to": first[data] if again else None,
        }
    assert got.keys() == pages.keys()


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def test_personal_data_spans(spark, folder, texts):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    got = result(jobs.personal_data_spans(spark, folder))
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        spans = []
        for rank, (kind, pattern, valid) in enumerate(patterns):
            found = [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, t) if valid(m[0])]
            assert got[i][f"n_{kind}"] == len(found), (i, kind)
            spans += found
        line = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert got[i]["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        assert set(line.split(",")) <= set(got[i]["spans"].split(","))


def test_masked_texts_differ_only_at_the_spans(spark, folder, texts):
    docs = spark.read.parquet(folder + "/documents.parquet")
    found = result(find_personal_data(docs, RunContext.for_session(spark, "spans")))
    got = result(mask_personal_data(docs, RunContext.for_session(spark, "mask")))
    assert got.keys() == texts.keys() and got[10**6 + 10]["text"] is None
    for i, t in texts.items():
        out, at = "", 0
        for s in found[i]["spans"]:
            if s["start"] >= at:
                out += t[at : s["start"]] + ("" if s["kind"] == "term" else f"[{s['kind'].upper()}]")
            at = max(at, s["end"])
        assert (got[i]["text"] or "") == out + t[at:]


def test_terms_next_to_data_of_few_texts_are_removed(spark):
    """A name next to one person's address, and an employer next to three."""
    texts = [  # made up for this test
        "write to Jane at j@x.org today", "ask Jane (j@x.org) first", "Acme staff: k@x.org", "from Acme: l@x.org", "Acme has m@x.org",
        *["only copied n@x.org"] * 3, *[f"write to ask staff first today from text {i} has" for i in range(60)],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = result(mask_personal_data(docs, RunContext.for_session(spark, "few")))
    assert [got[i]["text"] for i in range(6)] == [
        "write to  at [EMAIL] today", "ask  ([EMAIL]) first", " staff: [EMAIL]", "from : [EMAIL]", " has [EMAIL]", "only copied [EMAIL]",
    ]


def test_revealing_terms_are_removed_from_whole_texts(spark):
    """Also far from any data, and from texts without data."""
    far = "word " * 30
    texts = [  # made up for this test
        *[f"ACME mail: a{i}@x.org {far}" for i in range(30)], f"b@x.org {far}Acme, acme", "é Acme, word",
        *[f"mail with word {i}" for i in range(400)],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = result(find_personal_data(docs, RunContext.for_session(spark, "far")))
    assert [(s["kind"], s["start"], s["end"]) for s in spans[30]["spans"]] == [("email", 0, 7), ("term", 158, 162), ("term", 164, 168)]
    got = result(mask_personal_data(docs, RunContext.for_session(spark, "far")))
    assert [got[i]["text"] for i in (0, 30, 31, 32)] == [f" mail: [EMAIL] {far}", f"[EMAIL] {far}, ", "é , word", "mail with word 0"]


def test_piece_round_trip(spark, folder, texts):
    got = result(jobs.piece_round_trip(spark, folder))
    assert {i for i, r in got.items() if not r["same_text"]} == {i for i, t in texts.items() if "▁" in t}


def test_scores_on_labelled_documents(spark, folder):
    """At the larger size, scores of labelled documents agree with the labels."""
    larger = feed_dir("sf0.1")
    labels = spark.read.parquet(larger + "/labels.parquet")
    labels = labels.withColumnRenamed("toxic", "is_toxic").withColumnRenamed("quality", "is_good")
    toxic = jobs.toxicity_scores(spark, larger).join(labels, "doc_id")
    caught = toxic.groupBy("is_toxic").agg(F.avg(F.col("toxic").cast("int"))).collect()
    assert dict(caught)[1] > 0.95 and dict(caught)[0] < 0.01
    good = jobs.site_quality_scores(spark, larger).join(labels, "doc_id")
    kept = dict(good.groupBy("is_good").agg(F.avg(F.col("good").cast("int"))).collect())
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_toxicity_of_documents_held_back(spark):
    """Fitted on half of the labels, scored on the other half."""
    docs, labels = (spark.read.parquet(f"{feed_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    fitted = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
    model = train_toxicity(docs, labels.filter(fitted), RunContext.for_session(spark, "held-back"))
    rest = labels.filter(~fitted).select("doc_id", F.col("toxic").alias("is_toxic"))
    scored = score_toxicity(docs.select("doc_id", "text").join(rest, "doc_id"), model)
    found = dict(scored.groupBy("is_toxic").agg(F.avg(F.col("toxic").cast("int"))).collect())
    assert found[1] > 0.8 and found[0] < 0.03


def test_long_address_list(spark):
    """Made-up addresses; the time grows with their number, not with its square."""
    n = 60_000
    text = " ".join(f"user{k}@mail{k}.example" for k in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = find_personal_data(docs, RunContext.for_session(spark, "personal")).first()["spans"]
    assert [text[s["start"] : s["end"]] for s in spans] == text.split(" ")
    masked = mask_personal_data(docs, RunContext.for_session(spark, "personal")).first()["text"]
    assert masked == " ".join(["[EMAIL]"] * n)
