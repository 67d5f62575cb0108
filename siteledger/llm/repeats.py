"""Find passages that occur in several texts of a corpus, in bounded memory.

A passage is a window of ``width`` units (words or bytes). Every window has an
anchor: the run of a few units inside it whose hash is least. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a corpus
has far fewer anchors than windows. Three steps build on that:

1. ``anchor_sketches`` counts anchors in a count-min sketch of fixed size. Each
   task fills its own; the sketches merge slice by slice. Counts are never too
   low, so a window whose anchor is estimated to occur once occurs once. Short
   runs of bytes also repeat by chance, so windows of bytes are sifted again by
   longer anchors.
2. ``repeated_pieces`` cuts the stretches of possibly repeated windows out of
   their texts, at places that depend only on the content, so that copies of a
   passage give equal pieces.
3. ``settle`` decides equal pieces together: all but those of the smallest
   document are repeats. What pieces share only in part is left to the caller,
   who looks at each distinct piece once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import arrays
from siteledger.session import new_run_dir

#: Units in an anchor, for each sketch; a window must be longer.
ANCHORS = {"words": (16,), "bytes": (16, 32)}
#: The sketch is merged in this many slices.
SLICES = 64
#: A piece ends, on average, after this many anchors.
PIECE_ANCHORS = 64
#: Merged sketches, each with the units in its anchors.
Planes = Sequence[tuple[int, Broadcast]]


def read_units(kind: str, data: np.ndarray, ends: np.ndarray, seed: int = 1):
    """Symbols of all units, their first bytes, the bytes after them, and each text's range of units."""
    if kind == "bytes":
        at = np.arange(len(data) + 1)
        return arrays.byte_symbols(data, seed), at[:-1], at[1:], ends
    starts, stops, owned = arrays.words(data, ends, arrays.NOT_SPACE)
    return arrays.word_symbols(data, starts, stops, seed), starts, stops, owned


def windows(owned: np.ndarray, width: int) -> np.ndarray:
    """The first unit of every window that lies inside one text."""
    return arrays.ranges(owned[:-1], np.maximum(np.diff(owned) - width + 1, 0))


def anchors(symbols: np.ndarray, first: np.ndarray, width: int, units: int) -> np.ndarray:
    """The hash of each window's anchor."""
    if not len(first):
        return np.zeros(0, np.uint64)
    return arrays.sliding_min(arrays.rolling(symbols, units), width - units + 1)[first]


def changes(least: np.ndarray, first: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
    """Where a run of neighbouring windows with one anchor begins, among some of the windows or all."""
    fresh = np.ones(len(first), dtype=bool)
    fresh[1:] = (least[1:] != least[:-1]) | (np.diff(first) != 1)
    if among is not None:
        fresh[1:] |= ~among[:-1]
        fresh &= among
    return fresh


def maybe_repeated(symbols: np.ndarray, first: np.ndarray, width: int, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Which windows no sketch rules out."""
    among = np.ones(len(first), dtype=bool)
    for units, plane in planes:
        least = anchors(symbols, first, width, units)
        fresh = changes(least, first, among)
        if not fresh.any():
            break
        among &= Sketch.repeated(plane, least[fresh])[np.maximum(np.cumsum(fresh) - 1, 0)]
    return among


class Sketch:
    """Counts of 0, 1, or 2 and more, for two hashes of a value, in two planes of bits."""

    def __init__(self, bits: int):
        self.row = 1 << (bits - 1)
        self.once, self.twice = (np.zeros(2 * self.row // 8, np.uint8) for _ in range(2))

    def cells(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = arrays.mixed(values)
        mask = np.uint64(self.row - 1)
        return (spread & mask).astype(np.int64), ((spread >> np.uint64(33)) & mask).astype(np.int64) + self.row

    def add(self, values: np.ndarray) -> None:
        for cells in self.cells(values):
            cells.sort()
            again = cells[1:][cells[1:] == cells[:-1]]
            at, bits = _packed(cells)
            self.twice[at] |= bits & self.once[at]
            self.once[at] |= bits
            at, bits = _packed(again)
            self.twice[at] |= bits

    @staticmethod
    def repeated(twice: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Whether each value may have been added more than once."""
        sketch = Sketch.__new__(Sketch)
        sketch.row = len(twice) * 4
        found = np.ones(len(values), dtype=bool)
        for cells in sketch.cells(values):
            found &= (twice[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return found


def _packed(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted cell numbers as distinct bytes of a plane and the bits set in them."""
    if not len(cells):
        return cells, np.zeros(0, np.uint8)
    at = cells >> 3
    begins = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[begins], np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), begins)


def anchor_sketches(docs: DataFrame, text: str, kind: str, width: int, bits: int) -> list[tuple[int, Broadcast]]:
    """For each length of anchor, the merged plane of anchors that may occur more than once, broadcast.

    A plane has ``2**bits`` bits whatever the corpus has; with more anchors
    than that, more windows are taken for repeated and settled later.
    """
    sketches: list[tuple[int, Broadcast]] = []
    for units in ANCHORS[kind]:
        sketches.append((units, _anchor_sketch(docs, text, kind, width, bits, units, list(sketches))))
    return sketches


def shared_anchors(firsts: DataFrame, text: str, kind: str, width: int, bits: int) -> Planes:
    """The sketch of the longest anchors that may occur more than once among distinct pieces.

    Most repeats are copies of whole pieces, so far fewer anchors are left than in the corpus.
    """
    units = ANCHORS[kind][-1]
    return [(units, _anchor_sketch(firsts, text, kind, width, bits, units, []))]


def _anchor_sketch(docs: DataFrame, text: str, kind: str, width: int, bits: int, units: int,
                   before: list[tuple[int, Broadcast]]) -> Broadcast:
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, planes = Sketch(bits), unpacked(before)
        for part in arrays.slices(batches, "text"):
            data, ends = arrays.buffers(part.column(0))
            symbols, _, _, owned = read_units(kind, data, ends)
            first = windows(owned, width)
            least = anchors(symbols, first, width, units)
            sketch.add(least[changes(least, first, maybe_repeated(symbols, first, width, planes))])
        if sketch.once.any():
            yield from _planes(range(SLICES), np.split(sketch.once, SLICES), np.split(sketch.twice, SLICES))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        size = (1 << bits) // 8 // SLICES
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(pa.decompress(p, size, "zstd"), np.uint8) for p in packed)
                if part not in merged:
                    merged[part] = once.copy(), twice.copy()
                    continue
                mine = merged[part]
                mine[1][:] |= twice | (mine[0] & once)
                mine[0][:] |= once
        yield from _planes(merged, [np.zeros(0, np.uint8)] * len(merged), [m[1] for m in merged.values()])

    schema = "part int, once binary, twice binary"
    filled = docs.select(F.col(text).alias("text")).mapInArrow(fill, schema)
    merged = filled.repartition(SLICES, "part").mapInArrow(merge, schema)
    packed = {row.part: bytes(row.twice) for row in merged.select("part", "twice").collect()}
    return docs.sparkSession.sparkContext.broadcast((bits, tuple(packed.get(i, b"") for i in range(SLICES))))


def unpacked(sketches: list[tuple[int, Broadcast]]) -> list[tuple[int, np.ndarray]]:
    """Planes as a task needs them; they travel compressed, as most of their bits are 0."""
    return [(units, _plane(*packed.value)) for units, packed in sketches]


def _plane(bits: int, parts: tuple[bytes, ...]) -> np.ndarray:
    size = (1 << bits) // 8 // SLICES
    plane = np.zeros((SLICES, size), np.uint8)
    for own, part in zip(plane, parts):
        if part:
            own[:] = np.frombuffer(pa.decompress(part, size, "zstd"), np.uint8)
    return plane.reshape(-1)


def _planes(parts, once, twice) -> Iterator[pa.RecordBatch]:
    for part, *planes in zip(parts, once, twice):
        packed = [pa.array([pa.compress(np.ascontiguousarray(p), "zstd", asbytes=True)], pa.binary()) for p in planes]
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *packed], names=["part", "once", "twice"])


def repeated_pieces(docs: DataFrame, text: str, doc_id: str, kind: str, width: int,
                    sketches: list[tuple[int, Broadcast]]) -> DataFrame:
    """Stretches of windows whose anchors may be repeated.

    One row per piece: the document and a hash of its text, the first unit,
    the number of windows, the piece's content and a 128-bit hash of it. For
    words, the content is the words joined by one space.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = unpacked(sketches)
        for part in arrays.slices(batches, "text"):
            data, ends = arrays.buffers(part.column(2))
            symbols, starts, stops, owned = read_units(kind, data, ends)
            first = windows(owned, width)
            among = maybe_repeated(symbols, first, width, planes)
            if not among.any():
                continue
            # A piece ends where windows stop being repeated, or at an anchor that its hash makes an end.
            least = anchors(symbols, first, width, ANCHORS[kind][0])
            split = changes(least, first) & (arrays.mixed(least + np.uint64(1)) % np.uint64(PIECE_ANCHORS) == 0)
            fresh = changes(np.cumsum(split), first, among)
            begins = np.flatnonzero(fresh)
            last = np.flatnonzero(among & np.append(fresh[1:] | ~among[1:], True))
            begin, count = first[begins], last - begins + 1
            row = np.searchsorted(owned, begin, side="right") - 1
            raw = data.tobytes()
            bodies = [raw[a:b] for a, b in zip(starts[begin].tolist(), stops[begin + count + width - 2].tolist())]
            if kind == "words":
                bodies = [b" ".join(b.split()) for b in bodies]
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(rows), part.column(1).take(rows), pa.array(begin - owned[row], pa.int32()),
                pa.array(count, pa.int32()), pa.array([xxhash.xxh3_128_digest(b) for b in bodies], pa.binary()),
                pa.array(bodies, pa.binary())], names=["doc", "text_key", "begin", "windows", "piece", "body"])

    known = docs.filter(F.col(doc_id).isNotNull())
    rows = known.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc long, text_key long, begin int, windows int, piece binary, body binary")


def distinct_pieces(pieces: DataFrame) -> DataFrame:
    """Each piece's content once, with the smallest document that has it."""
    return pieces.groupBy("piece").agg(F.min("doc").alias("doc"), F.first("body").alias("body"))


def settle(pieces: DataFrame, firsts: DataFrame, partly: DataFrame, width: int) -> DataFrame:
    """The repeated units of each document, as a list of spans.

    ``partly`` has, for a piece's smallest document, the spans of the piece
    that also start in a still smaller one; in all other documents the whole
    piece is a repeat.
    """
    whole = F.array(F.struct(F.lit(0).alias("begin"), (F.col("windows") + width - 1).alias("end")))
    known = firsts.select("piece", F.col("doc").alias("first_doc")).join(partly, "piece", "left")
    known = stored(known, "repeats")
    found = (pieces.select("doc", "text_key", "begin", "windows", "piece").join(known, "piece")
             .withColumn("spans", F.when(F.col("doc") > F.col("first_doc"), whole).otherwise(F.col("spans")))
             .filter(F.size("spans") > 0)
             .select("doc", "text_key", F.transform("spans", lambda s: F.struct((F.col("begin") + s.begin).alias("begin"),
                                                                                (F.col("begin") + s.end).alias("end"))).alias("spans")))
    # Rows that share an id and a text give equal lists.
    return found.groupBy("doc", "text_key").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def with_spans(docs: DataFrame, text: str, doc_id: str, spans: DataFrame, name: str) -> DataFrame:
    """Add each document's spans (null: none) as a column."""
    spans = spans.select(F.col("doc").alias("__doc"), F.col("text_key").alias("__key"), F.col("spans").alias(name))
    same = (F.col(f"`{doc_id}`").cast("long") == F.col("__doc")) & (F.xxhash64(F.col(f"`{text}`")) == F.col("__key"))
    # Spans are short beside the texts: hashing them saves sorting whole texts.
    return docs.join(spans.hint("shuffle_hash"), same, "left").drop("__doc", "__key")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    session: SparkSession = frame.sparkSession
    path = new_run_dir(session, name)
    frame.write.parquet(path, compression="zstd")
    return session.read.parquet(path)
