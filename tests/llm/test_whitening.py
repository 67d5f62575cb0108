"""Whitened vectors against a plain version with exact fractions. Vectors are made up for the test."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from siteledger.llm import whitening

SCHEMA = "id long, vector array<float>, whitened string, Deviation int"


def rows():
    rng = np.random.default_rng(4)
    mix = rng.normal(size=(5, 5))
    vectors = [list(map(float, v)) for v in (rng.normal(size=(300, 5)) @ mix).astype(np.float32)]
    vectors += vectors[:40] + [vectors[0]] * 60
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [math.nan, 1.0, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]
    return [(i, v, "x", 1) for i, v in enumerate(vectors + odd)], len(vectors)


def test_whitened_vectors(spark):
    given, usable = rows()
    frame = spark.createDataFrame(given, SCHEMA).repartition(5)
    model = whitening.fit(frame, "vector", components=4)
    x = {i: [math.floor(64 * Fraction(c)) + 1_000_000 for c in v] for i, v, *_ in given[:usable]}
    distinct = sorted(set(map(tuple, x.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    assert (model.count, model.sums) == (n, sums)
    centred = [[v - Fraction(s, n) for v, s in zip(row, sums)] for row in distinct]
    covariance = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(5)] for i in range(5)])
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-12)
    assert np.allclose(covariance @ model.components, model.components * model.variances, atol=1e-9 * values[0])
    assert np.allclose(model.explained, values[:4] / values.sum()) and model.identity_error < 1e-9

    found = {r.id: r for r in whitening.whiten(frame, model, "vector").collect()}
    assert set(found) == set(x)
    for i, row in found.items():
        assert row.deviation == sum((n * v - s) ** 2 for v, s in zip(x[i], sums))
        exact = np.array([float(v - Fraction(s, n)) for v, s in zip(x[i], sums)])
        assert np.allclose(row.whitened, exact @ model.components / np.sqrt(model.variances))


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_too_few_vectors(spark, vectors):
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    model = whitening.fit(frame, "vector")
    found = whitening.whiten(frame, model, "vector").collect()
    assert len(model.variances) == 0 and len(found) == sum(bool(v) for v in vectors)
    assert all(r.whitened == [] and r.deviation == 0 for r in found)


def test_very_large_entries(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0], "x", 1), (2, [-1e30, 1.0], "x", 1), (3, [0.5, 3e9], "x", 1)], SCHEMA)
    model = whitening.fit(frame, "vector")
    assert model.identity_error < 1e-4
    assert [r.deviation for r in whitening.whiten(frame, model, "vector").collect()] == [None] * 3
