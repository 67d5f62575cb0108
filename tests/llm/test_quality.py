"""Held-out accuracy of the rule ensemble, and its behaviour on odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from siteledger.llm.quality import STATISTICS, Comparison, RuleModel, classify, fit, paths, with_statistics
from tests.llm.conftest import odd_texts


def test_held_out_accuracy(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = classify(docs.join(labels, "doc_id").filter(held_out), fit(docs, labels.filter(~held_out))).collect()
    good, bad = ([r.score for r in rows if r.quality == label] for label in (1, 0))
    ordered = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ordered > 0.95
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9


def statistics(text: str | None) -> dict[str, float]:
    """The statistics of one text, counted one by one."""
    own = (text or "").encode()
    words = own.split()
    kinds = {"lines": b"\n", "spaces": b" \t\v\f\r", "stops": b".,;:?'\"()-", "digits": b"0123456789",
             "capitals": bytes(range(65, 91)), "letters": bytes([*range(97, 123), *range(128, 256)])}
    counts = {kind: sum(b in members for b in own) for kind, members in kinds.items()}
    counts["symbols"] = len(own) - sum(counts.values())
    closing = [w for w in words if w[-1] not in b"".join(kinds.values())]
    of_words = {"word_length": sum(map(len, words)), "distinct_words": len(set(words)), "symbol_words": len(closing),
                "repeated_words": sum(a == b for a, b in zip(words, words[1:]))}
    return ({kind: n / max(len(own), 1) for kind, n in counts.items()} | {kind: n / max(len(words), 1) for kind, n in of_words.items()}
            | {"word_count": len(words)})


def test_statistics_and_score_against_a_plain_version(spark, odd_docs):
    rules = [((Comparison("letters", True, 0.6), Comparison("distinct_words", False, 0.9)), 1.5), ((Comparison("stops", True, 0.05),), -0.7)]
    texts = odd_docs.select("doc_id", "text")
    scores = {r.doc_id: r.score for r in classify(texts, RuleModel(0.2, rules)).collect()}
    for r in with_statistics(texts).collect():
        want = statistics(r.text)
        assert [r[s] for s in STATISTICS] == pytest.approx([want[s] for s in STATISTICS]), r.doc_id
        total = 0.2 + sum(w for rule, w in rules if all((want[s] > limit) == above for s, above, limit in rule))
        assert scores[r.doc_id] == pytest.approx(1 / (1 + math.exp(-total)))


def test_rules_follow_paths():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2
  If (feature 0 <= 0.5)
   If (feature 4 > 1.0E-4)
    Predict: 0.0
   Else (feature 4 <= 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0"""
    low, high = Comparison("letters", False, 0.5), Comparison("letters", True, 0.5)
    assert paths(tree) == [(low,), (low, Comparison("symbols", True, 1e-4)), (low, Comparison("symbols", False, 1e-4)), (high,)]


def test_odd_rows(spark, odd_docs):
    model = RuleModel(0.0, [((Comparison("letters", False, 0.1),), -2.0), ((Comparison("word_count", True, 3.0),), 1.0)])
    rows = classify(odd_docs.withColumn("Score", F.lit("x")).withColumn("letters", F.lit("kept")), model).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        assert 0 < r.score < 1 and r.letters == "kept" and r.predicted == int(r.score >= 0.3)
    assert next(r.score for r in rows if r.doc_id == 0) == pytest.approx(1 / (1 + math.exp(2)))
    assert with_statistics(odd_docs.filter("text is null")).select(*STATISTICS).distinct().collect() == [(0.0,) * len(STATISTICS)]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1, None], 1.0), ([0], 0.0)])
def test_one_label(spark, labels, score):
    rows = spark.createDataFrame([(i, "a b", label) for i, label in enumerate(labels)], "doc_id long, text string, quality int")
    found = classify(spark.createDataFrame([("a",)], "text string"), fit(rows, rows)).first()
    assert found.score == pytest.approx(score, abs=1e-9)
