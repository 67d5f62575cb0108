"""Every stage of the corpus pipeline on rows made up for the test, with columns named like those that operators add."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, ids string, Fingerprint string, score string, n_words int, kept_text string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def sentence(seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


@pytest.fixture
def stage(spark, tmp_path):
    def run(name: str, rows: list[tuple], benchmark: list[tuple] = ()) -> list:
        frame = spark.createDataFrame([(i, t, "mine", "print", "high", 7, "kept", len(t or "")) for i, t in rows], SCHEMA)
        frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(benchmark), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        labels = [(i, int(i % 2), 0) for i, _ in rows if i is not None]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").distinct().write.parquet(f"{tmp_path}/labels.parquet")
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
        found = STAGES[name](spark, docs, str(tmp_path))
        assert found.columns[:len(docs.columns)] == docs.columns
        rows = found.collect()
        assert all((r.ids, r.Fingerprint, r.score, r.n_words, r.kept_text) == ("mine", "print", "high", 7, "kept") for r in rows)
        return rows
    return run


def test_one_row_of_each_group_stays(stage):
    same, other = sentence(1), sentence(2)
    rows = [(1, same), (1, same), (2, same), (None, same), (None, same), (None, other), (None, other), (1, sentence(3)), (4, None), (5, "")]
    found = stage("near duplicates", rows)
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted([(1, same), (0, other), (1, sentence(3)), (4, "")])


def test_cuts_keep_the_layout(stage):
    passage = sentence(4, 60)
    rows = [(1, f"{sentence(5)}\n{passage}"), (2, f"First line.\n\n{passage}\n\tSecond  line.\n"), (3, passage), (4, None), (5, " a\n b ")]
    found = {r.doc_id: (r.text, r.n_chars) for r in stage("repeated passages", rows)}
    want = {1: rows[0][1], 2: "First line.\n\nSecond  line.\n", 4: None, 5: " a\n b "}
    assert found == {i: (t, None if t is None else len(t)) for i, t in want.items()}


def test_benchmark_text_goes(stage):
    item = sentence(6, 12)
    found = stage("benchmark text", [(1, f"{sentence(7)} {item.upper()} x"), (2, item[:40]), (3, None)], [("q1", item), (None, None)])
    assert sorted(r.doc_id for r in found) == [2, 3]


def test_bad_documents_go(stage):
    rows = [(i, sentence(i) + "." if i % 2 else "$$$ ### " * 20) for i in range(200)]
    found = {r.doc_id for r in stage("quality classifier", rows)}
    assert found == {i for i in range(200) if i % 2}


def test_ids_are_added(stage):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = {r.doc_id: r for r in stage("token ids", [(1, "hello  world"), (2, None), (3, "")])}
    assert [len(found[i].ids_) == found[i].n_tokens and found[i].reversible for i in (1, 2, 3)] == [True] * 3
    assert found[1].n_tokens > 1 and found[2].n_tokens == 0
