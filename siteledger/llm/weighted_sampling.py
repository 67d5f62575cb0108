"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. Each sample
draws, for every word, gamma-distributed numbers that depend on the word alone,
and keeps the word and weight level that come out least. Two documents agree in
a sample with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm import arrays

SAMPLES = 128
#: Different words of a text that are drawn for at once.
BLOCK = 256
#: A word's 64-bit hash is read as five numbers of so many bits, one for each table of ``_tables``.
INDEX_BITS = (13, 13, 13, 13, 12)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """Random numbers of each sample: four tables of exponential ones and a table of uniform ones."""
    rng = np.random.default_rng(7)
    *exponential, uniform = ((1 << bits, SAMPLES) for bits in INDEX_BITS)
    return *(rng.standard_exponential(shape, dtype=np.float32) for shape in exponential), rng.random(uniform, dtype=np.float32)


def _draws(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word's hash and each sample: r, beta and log c.

    The sum of two exponential numbers has a gamma distribution of shape 2.
    Every bit of the hash counts, so different words have different draws.
    """
    parts, shift = [], 0
    for table, bits in zip(_tables(), INDEX_BITS):
        parts.append(table[((words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)])
        shift += bits
    r, more, c, rest, beta = parts
    r += more
    c += rest
    return r, beta, np.log(c, out=c)


def add_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint: two hexadecimal digits for each of ``SAMPLES`` samples.

    Words are runs of characters other than white space, compared as they are.
    A text without words (or null) has an empty fingerprint. An existing column
    named like ``fingerprint`` is replaced.
    """
    def compute(texts: pa.Array, _: pa.RecordBatch) -> Sequence[pa.Array]:
        data, ends = arrays.buffers(texts)
        starts, stops, owned = arrays.words(data, ends, arrays.NOT_SPACE)
        hashes = arrays.word_symbols(data, starts, stops)
        return [pa.array([signature(hashes[a:b]) for a, b in zip(owned[:-1].tolist(), owned[1:].tolist())], pa.string())]

    return arrays.map_texts(docs, text, f"`{fingerprint}` string", compute)


def signature(words: np.ndarray) -> str:
    """The fingerprint of a text, from the hashes of all its words."""
    if not len(words):
        return ""
    words, counts = np.unique(words, return_counts=True)
    least = np.full(SAMPLES, np.inf, np.float32)
    for at in range(0, len(words), BLOCK):
        r, beta, log_c = _draws(words[at:at + BLOCK])
        weights = counts[at:at + BLOCK]
        several = np.flatnonzero(weights > 1)
        level = np.zeros_like(r)  # of a weight of 1
        level[several] = np.floor(np.log(weights[several].astype(np.float32))[:, None] / r[several] + beta[several])
        np.minimum(least, (log_c - r * (level - beta + 1)).min(axis=0), out=least)
    # A sample's value depends only on the word and level that gave it, so its bits stand for them.
    return (arrays.mixed(least.view(np.uint32).astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).tobytes().hex()


def likeness(one: str | Column, other: str | Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1; only empty ones resemble an empty one."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (x.fillna("").to_numpy(object) for x in (a, b))
        known = (a != "") & (b != "")
        near = ((a == "") & (b == "")).astype(float)
        one, other = (np.frombuffer("".join(x[known]).encode(), np.uint16).reshape(-1, SAMPLES) for x in (a, b))  # two digits a sample
        same = (one == other).mean(axis=1)
        near[known] = np.maximum(0.0, (same - 1 / 256) / (1 - 1 / 256))  # different samples agree once in 256 times
        return pd.Series(near)

    return compare(one, other)
