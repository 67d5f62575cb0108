"""Queries whose columns are derived from an operator's output, on a small data folder."""

from __future__ import annotations

import hashlib

from siteledger.llm import queries
from siteledger.llm.personal_data import KINDS, match_patterns


def test_personal_data_spans(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in queries.texts(spark, odd_dir).collect()}
    rows = queries.personal_data_spans(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        base = match_patterns(texts[r.doc_id])
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, end, kind in base]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(r.spans.split(","))  | {""}
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(k == i for *_, k in base) for i in range(4)]


def test_whitened_embeddings(spark, odd_dir):
    rows = queries.whitened_embeddings(spark, odd_dir).filter("vec_id is not null").collect()
    assert {r.component for r in rows} == set(range(1, 17)) and max(r.identity_error for r in rows) < 1e-4
