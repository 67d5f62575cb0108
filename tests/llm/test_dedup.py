"""Passage and byte removal against plain versions that compare every window with every other."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from siteledger.llm import repeats, suffix_dedup
from siteledger.llm.substring_dedup import remove_repeated_passages
from siteledger.llm.suffix_dedup import remove_repeated_bytes


def windows_removed(units_by_doc: dict, width: int) -> dict:
    """Plain version: mark every unit in a window that starts in a document with a smaller id."""
    first: dict = {}
    for doc in sorted(units_by_doc):
        for i in range(len(units_by_doc[doc]) - width + 1):
            first.setdefault(tuple(units_by_doc[doc][i:i + width]), doc)
    gone = {}
    for doc, units in units_by_doc.items():
        mask = [False] * len(units)
        for i in range(len(units) - width + 1):
            if first[tuple(units[i:i + width])] < doc:
                mask[i:i + width] = [True] * width
        gone[doc] = mask
    return gone


def test_repeated_passages(odd_docs):
    rows = remove_repeated_passages(odd_docs, width=20, sketch_bits=16).collect()
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in odd_docs.collect()}
    gone = windows_removed(words, 20)
    assert len(rows) == len(words)
    assert sum(map(sum, gone.values())) > 500
    for r in rows:
        kept = [w for w, g in zip(words[r.doc_id], gone[r.doc_id]) if not g]
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words[r.doc_id]), sum(gone[r.doc_id]), " ".join(kept)), r.doc_id
    assert set(rows[0].asDict()) == {"doc_id", "text", "piece", "kept_text", "n_words", "n_removed"}


def test_repeated_bytes(odd_docs):
    rows = remove_repeated_bytes(odd_docs, width=50, sketch_bits=16).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    gone = windows_removed(texts, 50)
    assert len(rows) == len(texts)
    for r in rows:
        own, mask = texts[r.doc_id], gone[r.doc_id]
        runs = "".join("x" if g else "." for g in mask)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(own), sum(mask), len(re.findall("x+", runs))), r.doc_id
        assert bytes(r.kept_bytes) == bytes(b for b, g in zip(own, mask) if not g)


def test_widespread_bytes(spark, odd_docs, monkeypatch):
    """Strings of widespread anchors are dealt out by content, with the same result."""
    monkeypatch.setattr(suffix_dedup, "SAMPLE", 1)
    for limit in (0, 300):
        monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", limit)
        test_repeated_bytes(odd_docs)


def test_widespread_passage_is_dealt_out(spark):
    """A line in many texts that differ around it does not bring them all to one suffix array."""
    rng = random.Random(3)
    line = "This made-up notice stands in every text of this test, whatever else the text says."
    rows = [(i, i.to_bytes(16, "big"), f"{rng.getrandbits(100):030x}{line}{rng.getrandbits(100):030x}".encode()) for i in range(20_000)]
    pieces = spark.createDataFrame(rows, "doc long, piece binary, body binary")
    found = suffix_dedup.segments(pieces.select("piece", "doc", "body"), 50, suffix_dedup.widespread(pieces, 50))
    largest = found.groupBy("anchor").agg(F.sum(F.length("body")).alias("size")).agg(F.max("size")).first()[0]
    assert largest < 2 * suffix_dedup.ARRAY_BYTES


def test_strings_of_one_piece_do_not_travel(spark):
    """Only strings that another piece may have are dealt out to suffix arrays."""
    rng = random.Random(5)
    line = b"This made-up line stands in two of the pieces of this test."
    bodies = [f"{rng.getrandbits(2000):0500x}".encode() + (line if i < 2 else b"") for i in range(50)]
    rows = [(i.to_bytes(16, "big"), i, body) for i, body in enumerate(bodies)]
    pieces = spark.createDataFrame(rows, "piece binary, doc long, body binary")
    shared = repeats.shared_anchors(pieces, "body", "bytes", 50, 24)
    found = suffix_dedup.segments(pieces, 50, suffix_dedup.widespread(pieces, 50), shared).collect()
    assert {r.doc for r in found} == {0, 1}
    assert all(any(line[i:i + 50] in r.body for r in found if r.doc == doc) for doc in (0, 1) for i in range(len(line) - 49))


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(none, sketch_bits=16).count() == 0
    assert remove_repeated_bytes(none, sketch_bits=16).count() == 0


def test_missing_and_shared_ids(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, passage), (4, passage), (4, passage), (7, passage)], "doc_id long, text string")
    removed = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs, sketch_bits=16).collect()}
    assert removed == {(None, 0), (4, 0), (7, 60)}
