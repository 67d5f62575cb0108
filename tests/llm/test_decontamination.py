"""Benchmark matches against a plain version that compares every window."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from siteledger.llm import decontamination
from siteledger.llm.decontamination import benchmark_matches
from tests.llm.conftest import odd_texts

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matches(spark, odd_docs):
    texts = odd_texts()
    long = [t for t in texts if t and len(t) > 200]
    items = [(1, long[0][40:170]), (2, long[1][5:60]), (10, long[2]), (3, "la la LA"), (3, "la la LA"), (4, ""), (5, None), (6, "A"),
             (7, "nowhere to be found"), (None, long[3][:90]), (8, "la " * 30), (9, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_matches(odd_docs, benchmark).collect()
    assert len(rows) == len(texts)
    assert sum(r.n_hit for r in rows) > 300
    for r in rows:
        own, hit, ids = words(texts[r.doc_id // 3]), set(), set()
        for item, text in items:
            test = words(text)
            n = min(10, len(test))
            for a in range(len(test) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == test[a:a + n]:
                        hit.update(range(b, b + n))
                        ids.add(item)
        ids.discard(None)
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(own), len(hit), sorted(map(str, ids)), bool(hit)), r.doc_id
        for m in r.matches:
            test = next(words(t) for i, t in items if str(i) == str(m["item"]))
            a, b, n = m.item_word, m.doc_word, m.n_words
            assert test[a:a + n] == own[b:b + n]
            assert a == 0 or b == 0 or test[a - 1] != own[b - 1]
            assert a + n == len(test) or b + n == len(own) or test[a + n] != own[b + n]


def test_a_large_benchmark_is_searched_in_blocks(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    test_matches(spark, odd_docs.withColumn("items", F.lit("replaced")))


def test_nothing_to_search(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in benchmark_matches(odd_docs, none).collect())
    assert benchmark_matches(odd_docs.limit(0), none).count() == 0
