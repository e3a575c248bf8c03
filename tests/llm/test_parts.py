"""Single parts of the corpus operators against plain versions."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from carelake.llm.imatch import fingerprint, likeness, subset_parts, term_hashes
from carelake.llm.jaccard_join import candidate_pairs, bitmap, join_group, linked
from carelake.llm.packing import evolve
from carelake.llm.pieces import PieceCodec
from carelake.llm.toxicity import fit_ordinal
from carelake.llm.warc import salvage, write_archives
from tests.conftest import feed_dir


def record(k: int, payload: bytes, kind: str = "resource") -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: {len(payload)}\r\n"
    head += f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


PAYLOADS = [b"", b"first", b"WARC/1.1\r\n is also text", bytes(range(256)) * 40, b"last"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_salvage_goes_on_after_damage(pack):
    """Archives are damaged on purpose; the records after the damage come back."""
    parts = [pack(record(k, p)) for k, p in enumerate(PAYLOADS)]
    whole = list(salvage(b"".join(parts)))
    assert [r.payload for r in whole] == PAYLOADS and all(r.type == "resource" for r in whole)

    noise = b"\x00noise\xff" * 9
    found = list(salvage(parts[0] + noise + b"".join(parts[1:])))
    assert [r.payload for r in found if r.type != "gap"] == PAYLOADS
    assert [(r.offset, r.size) for r in found if r.type == "gap"] == [(len(parts[0]), len(noise))]

    broken = bytearray(parts[1])
    broken[2:12] = b"\xee" * 10
    found = list(salvage(parts[0] + bytes(broken) + b"".join(parts[2:])))
    assert [r.payload for r in found if r.type != "gap"] == [PAYLOADS[0], *PAYLOADS[2:]]
    assert [(r.offset, r.size) for r in found if r.type == "gap"] == [(len(parts[0]), len(broken))]

    cut = b"".join(parts)[: -len(parts[-1]) // 2]
    assert [r.payload for r in salvage(cut) if r.type != "gap"][:3] == PAYLOADS[:3]
    assert list(salvage(b"")) == [] and [r.type for r in salvage(noise)] == ["gap"]


def test_salvage_reads_a_damaged_member_up_to_the_damage():
    """One byte of a member with many records is changed on purpose."""
    rng = np.random.default_rng(2)
    payloads = [rng.integers(97, 123, 400).astype(np.uint8).tobytes() for _ in range(200)]
    data = bytearray(gzip.compress(b"".join(record(k, p) for k, p in enumerate(payloads))))
    data[-2000:-1990] = b"\xff" * 10
    found = [r.payload for r in salvage(bytes(data)) if r.type != "gap"]
    assert len(found) > 180 and found == payloads[: len(found)]


def test_gaps_are_the_lost_bytes():
    """Three members of 50 records; ten bytes of the second are damaged on purpose."""
    rng = np.random.default_rng(6)
    payloads = [rng.integers(97, 123, 300).astype(np.uint8).tobytes() for _ in range(150)]
    members = [gzip.compress(b"".join(record(k, payloads[k], "response") for k in range(m, m + 50))) for m in (0, 50, 100)]
    data = bytearray(b"".join(members))
    second, third = len(members[0]), len(members[0]) + len(members[1])
    hit = (second + third) // 2
    data[hit : hit + 10] = bytes(b ^ 0xFF for b in data[hit : hit + 10])
    found = list(salvage(bytes(data)))
    kept = [r.payload for r in found if r.type != "gap"]
    assert kept[:50] == payloads[:50] and kept[-50:] == payloads[100:] and len(kept) > 115 and set(kept) < set(payloads)
    gaps = [r for r in found if r.type == "gap"]  # later records may repeat what was damaged
    assert hit - 1000 < gaps[0].offset <= hit and hit + 10 <= gaps[0].offset + gaps[0].size
    assert gaps[-1].offset + gaps[-1].size <= third and len(gaps) + len(kept) <= 151

    data[third - 8] ^= 1  # also the checksum of the second member
    assert [r for r in salvage(bytes(data)) if r.type == "gap"] == gaps

    # Damage from before the packing: the member itself is whole.
    plain = bytearray(b"".join(record(k, payloads[k]) for k in range(50)))
    at = len(b"".join(record(k, payloads[k]) for k in range(20)))
    plain[at : at + 4] = b"XXXX"
    packed = gzip.compress(bytes(plain))
    found = list(salvage(members[0] + packed + members[2]))
    assert len([r for r in found if r.type != "gap"]) == 149
    (gap,) = [r for r in found if r.type == "gap"]
    assert len(members[0]) < gap.offset and gap.size < 2 * len(packed) / 50


def test_each_archived_record_is_a_member(spark, tmp_path):
    """Damage to one record, made on purpose, leaves all others; one record is over 16 MB."""
    texts = [f"page {k} " * 50 for k in range(20)] + ["é" * 9_000_000]
    pages = spark.createDataFrame([(k, "http://x/", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "warc"))
    got = []
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len({r.offset for r in salvage(data)})
        broken = bytearray(data)
        broken[12:40] = b"\xee" * 28
        whole, left = ([r.payload.decode() for r in salvage(bytes(d)) if r.type != "gap"] for d in (data, broken))
        assert left == whole[1:]
        got += whole
    assert sorted(got) == sorted(texts)


def test_texts_outside_all_subsets_have_own_fingerprints():
    terms = [f"term{i}" for i in range(300)]
    lexicon = term_hashes([t.encode() for t in terms])
    parts = subset_parts(lexicon)
    assert not parts.any(1).all()  # some terms are in no subset
    for known in ((lexicon, parts), (lexicon[:0], parts[:0])):
        prints = [fingerprint(t, *known) for t in terms]
        assert all(p.any() for p in prints) and len({p.tobytes() for p in prints}) == len(terms)
        outside = [fingerprint(terms[i], *known) for i in range(300) if not subset_parts(term_hashes([terms[i].encode()])).any()]
        assert len(outside) > 1 and all(likeness(a, b) < 0.1 for a, b in zip(outside, outside[1:]))
        assert likeness(outside[0], outside[0]) == 1


def test_signature_tree_loses_no_link():
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(1, 3000)).astype(np.uint64)
        for _ in range(5):
            keep = base[rng.random(len(base)) < rng.uniform(0.8, 1)]
            sets.append(np.unique(keep if len(keep) else base))
    sizes = np.array([len(s) for s in sets])
    links = {(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j], 80)}
    found = {(max(i, j), min(i, j)) for a, b in candidate_pairs([bitmap(s) for s in sets], sizes, 80) for i, j in zip(a.tolist(), b.tolist())}
    assert links and links <= found
    root = list(range(len(sets)))
    for i, j in links:
        low, high = sorted((root[i], root[j]))
        root = [low if r == high else r for r in root]
    assert join_group(sets, 80).tolist() == root


def test_packing_places_every_item_once():
    sizes = np.random.default_rng(3).integers(1, 1024, 700)
    bins = evolve(sizes, [], 1024, 1)
    fill = np.bincount(bins, sizes)
    assert bins.min() >= 1 and fill.max() <= 1024
    assert (fill > 0).sum() <= 1.05 * sizes.sum() / 1024 + 1


def test_piece_ids_are_those_of_the_library():
    """Whole documents, and made-up texts without spaces, which are split or searched alone."""
    import sentencepiece

    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    codec, model = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in pq.read_table(feed_dir("sf0.001") + "/documents.parquet")["text"].to_pylist()]
    rng = np.random.default_rng(4)
    for letters, n in (("etaoinshr", 3000), ("abcXYZ0189+/", 5000), ("".join(map(chr, range(0x4E00, 0x5800))), 20_000)):
        texts.append("".join(rng.choice(list(letters), n)))
    texts += ["", " ", "  a  b ", "a" * 5000, "naïve Straße 1234567 ...", "\n\n\t x", "\U0001f600 a\U0001f600b", "é" * 70]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == model.encode(text), text[:50]
        assert codec.decode(ids) == text


def test_ordinal_model_orders_grades():
    """Held-out rows: more telling words, a higher expected grade."""
    rng = np.random.default_rng(1)
    grades = rng.integers(0, 4, 3000)
    ones = [(i, w) for i, g in enumerate(grades) for w in range(20) if rng.random() < (0.05 + 0.25 * g if w < 10 else 0.3)]
    rows, cols = np.array(ones).T
    fit = rows < 2000
    w, cuts = fit_ordinal(rows[fit], cols[fit], grades[:2000], 20, 3)
    assert (np.diff(cuts) >= 0).all() and w[:10].min() > w[10:].max()
    held = np.bincount(rows[~fit] - 2000, w[cols[~fit]], 1000)
    expected = (1 / (1 + np.exp(cuts - held[:, None]))).sum(1)
    means = [expected[grades[2000:] == g].mean() for g in range(4)]
    assert means == sorted(means)
