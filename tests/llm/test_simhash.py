"""Fingerprints, links and components against plain versions over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from siteledger.llm.components import connected_components
from siteledger.llm.simhash import links, near_duplicates
from tests.llm.conftest import odd_texts


def plain_simhash(text: str | None, n: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict, near) -> dict:
    """Plain version: follow links from each key."""
    found: dict = {}
    for start in sorted(values):
        if start in found:
            continue
        todo = [start]
        while todo:
            k = todo.pop()
            if k not in found:
                found[k] = start
                todo += [o for o in values if o not in found and near(values[k], values[o])]
    return found


def test_near_duplicates(odd_docs):
    prints = {3 * i: plain_simhash(t, 3) for i, t in enumerate(odd_texts())}
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    rows = near_duplicates(odd_docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(rows) == len(prints)


def test_links_in_many_parts(spark, monkeypatch):
    """Small groups and tiles, so that parts, tile pairs and blocks all come into play."""
    monkeypatch.setattr("siteledger.llm.simhash.GROUP", 40)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(300)}
    for v in rng.sample(sorted(values), 60):
        for _ in range(6):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    signed = {v - (v >> 63 << 64): v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "__bits long")
    found = {r.node: r.component for r in connected_components(links(frame, 3)).collect()}
    expected = components(signed, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {v: found.get(v, v) for v in signed} == expected


def test_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (9, 9)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_no_rows_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "c")], "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == [(5, 5), (None, 5), (None, None)]
