"""Texts as numpy arrays inside tasks, and the Arrow plumbing around them.

Operators that have to look at every byte or word of a text work on a slice of
an Arrow batch at a time: all texts of the slice form one byte array, and every
step is one vectorised pass over it. Slices are bounded in bytes, so a task's
memory does not depend on how many rows a batch has; only a single longer text
makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Few enough that the arrays of 8 bytes for each byte of text stay in a processor's cache.
SLICE_BYTES = 1 << 18

#: White space between words: space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_SYMBOLS = {seed: np.random.default_rng(seed).integers(1, 2**64, 256, dtype=np.uint64) for seed in (1, 2)}
_FACTOR = 0x9E3779B97F4A7C15


def map_texts(frame: DataFrame, text: str, added: str, compute: Callable[[pa.Array, pa.RecordBatch], Sequence[pa.Array]],
              without: Sequence[str] = ()) -> DataFrame:
    """Add columns that are computed from a text column, a slice of rows at a time.

    ``added`` declares the new columns; an existing column of the same name
    (in any case) is replaced, and those in ``without`` are left out.
    ``compute`` gets the slice's texts and the slice with all input columns.
    """
    fields = T.StructType.fromDDL(added)
    gone = {name.casefold() for name in [*fields.names, *without]}
    kept = [c for c in frame.columns if c.casefold() not in gone]
    renamed = {c: f"__{i}_{c}" for i, c in enumerate(frame.columns) if c not in kept and c in (text, *without)}
    source = renamed.get(text, text)
    given = frame.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"`{c}`").alias(n) for c, n in renamed.items()))
    names = [*kept, *fields.names]
    given_names = {n: c for c, n in renamed.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, source):
            own = part.rename_columns([given_names.get(n, n) for n in part.schema.names])
            new = compute(part.column(part.schema.get_field_index(source)), own)
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *new], names=names)

    schema = T.StructType([*(given.schema[c] for c in kept), *fields.fields])
    return given.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts have at most ``limit`` bytes, or one row."""
    for batch in batches:
        _, ends = buffers(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts and ends (nulls are empty)."""
    kind = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else pa.large_string()
    texts = texts.cast(kind)
    if texts.null_count:
        texts = texts.fill_null(b"" if kind == pa.large_binary() else "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    found = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return found[ends[0]:ends[-1]], ends - ends[0]


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list for each row, from all values in a row and the lists' lengths."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_symbols(data: np.ndarray, seed: int = 1) -> np.ndarray:
    return _SYMBOLS[seed][data]


def words(data: np.ndarray, ends: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find words: runs of ``member`` bytes inside one text.

    Returns the first byte of each word, the byte after it, and for each text
    the range of its words (one number more than there are texts).
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = member[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[ends] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[ends] = False
    after[:-1] = after[1:]
    stops = np.flatnonzero(inside[:-1] & ~after[:-1]) + 1
    return starts, stops, np.searchsorted(starts, ends)


def word_symbols(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word, from one running sum over all bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    factor = _FACTOR + 2 * seed
    powers = np.full(len(data) + 1, factor, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[seed][data] * powers[:-1], out=total[1:])
    inverse = np.full(int(starts[-1]) + 1, pow(factor, -1, 2**64), dtype=np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mixed((total[stops] - total[starts]) * inverse[starts])


def rolling(symbols: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` symbols, built up by doubling."""
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    power, have, done, out = symbols, 1, 0, None
    while True:
        if width & have:
            factor = np.uint64(pow(_FACTOR, have, 2**64))
            n = len(symbols) - done - have + 1
            if out is None:
                out = power
            else:
                out = out[:n] * factor
                out += power[done:done + n]
            done += have
        if done == width:
            return out
        following = power[have:]
        power = power[:-have] * np.uint64(pow(_FACTOR, have, 2**64))
        power += following
        have *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - total + lengths, lengths)


def covered(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the ranges."""
    depth = np.zeros(length + 1, dtype=np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    return np.cumsum(depth[:-1]) > 0
