"""Whiten embeddings: rotate and scale them so that their covariance is the identity.

The covariance is found by polarisation. For whole-number vectors, the squared
deviations of every dimension and of every sum of two dimensions are added up
exactly; half of what a sum's variance exceeds its two parts' by is their
covariance. Tasks send back one row of such totals each, whatever they read,
and only those of two dimensions each reach the driver, which solves for the
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteledger.llm.repeats import stored

#: Entries become whole numbers: this many steps to 1, counted from an offset.
STEPS, OFFSET = 64, 1_000_000
#: Vectors that a task handles at a time.
BLOCK = 2048
#: Whole numbers further from 0 are set to this, so that they fit 64 bits.
LARGEST = 1 << 48
#: Components with a smaller part of the variance are rounding noise.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """What whitening needs: the distinct vectors' number and sums, and the components with their variances."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(entries: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(STEPS * entries), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _usable(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose entries are all there and finite, their lengths, and those entries in a row."""
    kind = pa.large_list(pa.float64())
    vectors = vectors.cast(kind)
    ends = np.append(0, np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls become nan
    faults = np.append(0, np.cumsum(~np.isfinite(entries)))
    rows = np.flatnonzero((faults[ends[1:]] == faults[ends[:-1]]) & (np.diff(ends) > 0))
    lengths = np.diff(ends)[rows]
    return rows, lengths, entries[np.repeat(_member(rows, len(vectors)), np.diff(ends))]


def _member(rows: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, dtype=bool)
    mask[rows] = True
    return mask


def distinct_vectors(frame: DataFrame, vector: str) -> DataFrame:
    """Each usable vector once, as the bytes of its whole numbers, in ``x``."""
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lengths, entries = _usable(batch.column(0))
            raw = whole_numbers(entries).astype("<i8").tobytes()
            ends = np.append(0, np.cumsum(lengths)) * 8
            found = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["x"])

    return frame.select(F.col(vector).alias("vector")).mapInArrow(quantise, "x binary").distinct()


def totals(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], dtype: str) -> dict[int, Decimal | float]:
    """Add up, over all vectors, the numbers that ``compute`` returns for a block of them.

    Each task sends one row for each number, so what is collected depends on
    the vectors' length only.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK).column(0)
                block = np.frombuffer(b"".join(part.to_pylist()), "<i8").reshape(len(part), -1)
                total = total + compute(block).astype(np.float64 if dtype == "double" else object)
        if not isinstance(total, int):
            values = pa.array(total) if dtype == "double" else pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), values], names=["at", "total"])

    found = vectors.select("x").mapInArrow(add, f"at int, total {dtype}").groupBy("at").agg(F.sum("total").cast(dtype).alias("total"))
    return {r["at"]: r["total"] for r in found.collect()}


def _exact(block: np.ndarray) -> np.ndarray:
    """The block as it is if squares of its sums add up to less than 64 bits, else as unbounded numbers."""
    largest = 2 * float(np.abs(block).max(initial=0))
    return block if largest * largest * len(block) < 2**62 else block.astype(object)


def fit(frame: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening:
    """Find the components of the distinct vectors of ``frame``, largest variance first.

    Rows without a vector, or with null or non-finite entries, do not count.
    Of vectors of different lengths, those of the most frequent length count
    (of several, the greatest). Components without variance are left out, so
    there are none for fewer than two distinct vectors.
    """
    vectors = stored(distinct_vectors(frame, vector), "vectors")
    common = vectors.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, dims = common["count"], common["size"] // 8
    vectors = vectors.filter(F.octet_length("x") == common["size"])
    exact = "decimal(38,0)"
    sums = [int(v) for _, v in sorted(totals(vectors, lambda x: _exact(x).sum(axis=0), exact).items())]
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    one, other = np.triu_indices(dims)

    def squares(x: np.ndarray) -> np.ndarray:
        d = _exact(x - centre)
        return np.concatenate([((d[:, i:] + d[:, i:i + 1]) ** 2).sum(axis=0) for i in range(dims)])

    # A dimension added to itself has four times its own square.
    squared = np.empty((dims, dims), dtype=object)
    for at, total in totals(vectors, squares, exact).items():
        squared[one[at], other[at]] = squared[other[at], one[at]] = int(total)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what whole centres leave of the sums

    def variance(i: int, j: int) -> int:
        """n * n times the variance of the sum of two dimensions."""
        return n * squared[i, j] - (rest[i] + rest[j]) ** 2

    own = [variance(i, i) // 4 for i in range(dims)]
    twice = [[2 * own[i] if i == j else variance(i, j) - own[i] - own[j] for j in range(dims)] for i in range(dims)]
    covariance = np.array([[float(Fraction(v, 2 * n * n)) for v in row] for row in twice])
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    whole = float(np.trace(covariance))
    order = order[values[order] > LEAST_SHARE * whole]
    found = Whitening(n, sums, directions[:, order], values[order], values[order] / whole if whole else values[order], 0.0)
    return found._replace(identity_error=_identity_error(vectors, found))


def project(model: Whitening, x: np.ndarray) -> np.ndarray:
    """The whitened coordinates of whole-number vectors."""
    centre = np.array([s // model.count for s in model.sums], np.int64)
    rest = np.array([float(Fraction(s % model.count, model.count)) for s in model.sums])
    return ((x - centre) - rest) @ model.components / np.sqrt(model.variances)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on them."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = project(model, x)
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0)])

    found = np.array([v for _, v in sorted(totals(vectors, products, "double").items())]) / model.count
    mean = found[k * k:]
    return float(np.abs(found[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(frame: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, a coordinate for each component, and ``deviation`` to each row with a usable vector.

    ``deviation`` is the squared distance from the mean, times the squared
    number of distinct vectors: a whole number, exact, and null if it exceeds
    64 bits. Rows that :func:`fit` does not count, or whose vector has another
    length, are left out. Columns named like the new ones are replaced.
    """
    kept = [c for c in frame.columns if c.casefold() not in ("whitened", "deviation")]
    given = frame.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{vector}`").alias("__vector"))
    schema = T.StructType([*(given.schema[c] for c in kept), T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])
    dims = len(model.sums)
    sums = np.array([s % 2**64 for s in model.sums], np.uint64).view(np.int64)
    mean = np.array([s / model.count for s in model.sums]) if dims else np.zeros(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows, lengths, entries = _usable(part.column(part.num_columns - 1))
                fits = lengths == dims
                x = whole_numbers(entries[np.repeat(fits, lengths)]).reshape(-1, dims)
                coordinates = project(model, x)
                # Whole numbers wrap around at 64 bits, so a sum that fits is right whatever its parts did.
                with np.errstate(over="ignore"):
                    apart = ((x * np.int64(model.count) - sums) ** 2).sum(axis=1)
                far = ((x - mean) ** 2).sum(axis=1) * float(model.count) ** 2 >= 2**63
                k = coordinates.shape[1]
                ends = pa.array(np.arange(len(x) + 1) * k, pa.int32())
                own = part.take(pa.array(rows[fits]))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:len(kept)], pa.ListArray.from_arrays(ends, pa.array(coordinates.ravel())), pa.array(apart, mask=far)],
                    names=[*kept, "whitened", "deviation"])

    return given.filter(F.lit(dims > 0)).mapInArrow(run, schema)
