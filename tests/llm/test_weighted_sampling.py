"""Estimated likeness of fingerprints against the generalised Jaccard similarity itself."""

from __future__ import annotations

import random
from collections import Counter

from siteledger.llm.weighted_sampling import add_fingerprint, likeness


def test_likeness(spark):
    rng = random.Random(4)
    pairs = [(None, ""), ("a b", None), ("a b", "b a"), ("one", "two")]
    for _ in range(150):
        one = [f"w{int(rng.expovariate(0.05))}" for _ in range(rng.randint(20, 400))]
        kept = rng.randint(0, len(one))
        other = one[:kept] + [f"v{int(rng.expovariate(0.05))}" for _ in range(rng.randint(0, 200))]
        pairs.append((" ".join(one), "\n".join(other)))
    frame = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "id long, one string, other string, A string")
    rows = add_fingerprint(add_fingerprint(frame, "one", "a"), "other", "b").withColumn("near", likeness("a", "b")).collect()
    assert [r.near for r in sorted(rows, key=lambda r: r.id)[:4]] == [1, 0, 1, 0]
    errors = []
    for r in rows[4:]:
        a, b = Counter((r.one or "").split()), Counter((r.other or "").split())
        errors.append(r.near - sum((a & b).values()) / max(1, sum((a | b).values())))
    assert max(map(abs, errors)) < 0.2
    assert abs(sum(errors) / len(errors)) < 0.02


def test_likeness_of_long_texts(spark):
    """Many different words do not make texts alike."""
    words = lambda begin, end: " ".join(f"w{i}" for i in range(begin, end))
    pairs = [(words(0, 40_000), words(40_000, 80_000), 0.0), (words(0, 40_000), words(20_000, 60_000), 1 / 3)]
    frame = spark.createDataFrame(pairs, "one string, other string, jaccard double")
    rows = add_fingerprint(add_fingerprint(frame, "one", "a"), "other", "b").select("jaccard", likeness("a", "b").alias("near")).collect()
    near = {r.jaccard: r.near for r in rows}
    assert near[0.0] < 0.03
    assert abs(near[1 / 3] - 1 / 3) < 0.15


def test_no_rows(spark):
    assert add_fingerprint(spark.createDataFrame([], "text string")).count() == 0
