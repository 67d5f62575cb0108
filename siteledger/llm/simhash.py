"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

All links within the radius are found exactly. Fingerprints are compared in
tiles with numpy (exclusive-or and bit counts); tiles are ordered by population
count, and two tiles whose counts differ by more than the radius are skipped,
because a link changes the count by at most the radius. Two linked fingerprints
also agree in full on at least one of ``max_bits + 1`` blocks of bits, so tiles
are only formed among fingerprints that share the leading bits of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import arrays
from siteledger.llm.components import connected_components
from siteledger.llm.repeats import stored

#: Fingerprints that one task compares at a time; larger groups are dealt out in pairs of parts.
GROUP = 4096
TILE = 512


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to each document.

    Words are runs of characters other than white space, with A to Z in lower
    case; a shingle is ``shingle`` words in a row, each counted as often as it
    occurs. A shorter text is one shingle; a text without words (or null) has
    fingerprint zero, which links like any other. ``component_id`` is the
    smallest id that can be reached over links of at most ``max_bits`` bits,
    and null if no document reached has one. Existing columns of these names
    are replaced.
    """
    marked = with_fingerprints(docs, text, shingle)
    marked = marked.withColumn("__doc", F.col(f"`{doc_id}`"))
    prints = stored(marked.groupBy("__bits").agg(F.min("__doc").alias("doc")), "fingerprints")
    parts = connected_components(links(prints.select("__bits"), max_bits))
    known = prints.join(parts, prints["__bits"] == parts["node"], "left").select(
        "__bits", "doc", F.coalesce("component", "__bits").alias("component"))
    least = known.groupBy("component").agg(F.min("doc").alias("component_id"))
    labels = stored(known.join(least, "component").select(F.col("__bits").alias("__same"), "component_id"), "fingerprints")
    kept = [c for c in marked.columns if c.casefold() != "component_id"]
    return (marked.select(*(F.col(f"`{c}`") for c in kept)).join(labels, F.col("__bits") == F.col("__same"))
            .drop("__bits", "__same", "__doc"))


def with_fingerprints(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """Add ``fingerprint`` (16 hexadecimal digits) and the same bits as a number, ``__bits``."""
    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        bits = np.array([simhash(t or "", shingle) for t in texts.to_pylist()], dtype=np.uint64)
        return [pa.array([f"{b:016x}" for b in bits.tolist()], pa.string()), pa.array(bits.view(np.int64))]

    return arrays.map_texts(docs, text, "fingerprint string, __bits long", compute)


def simhash(text: str, shingle: int) -> int:
    """Bit by bit, what more than half of the shingles' XXH64 hashes (seed 42) have."""
    own = text.encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(own) - shingle + 1)].tolist()
    stops = (ends[min(shingle, len(own)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, stops)])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 16):
        part = np.frombuffer(hashes, np.uint8, min(8 << 16, len(hashes) - at), at)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    Within a group of linked fingerprints only a spanning forest is returned,
    so the output grows with the fingerprints and not with their pairs.
    """
    total = prints.count()
    blocks = max_bits + 1
    width = 64 // blocks
    lead = max(0, min(width, int(total / GROUP).bit_length()))
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned(__bits, {64 - i * width - lead}) & {(1 << lead) - 1}")
                              .alias("lead")) for i in range(blocks))) if lead else F.array(
        F.struct(F.lit(0).alias("block"), F.lit(0).cast("long").alias("lead")))
    dealt = prints.select("__bits", F.explode(keys).alias("key")).select("__bits", "key.block", "key.lead")
    sizes = dealt.groupBy("block", "lead").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    # A large group falls into parts, and each pair of parts is compared by itself.
    part = F.pmod(F.xxhash64("__bits"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda i: F.struct(F.least(i, F.col("part")).alias("one"), F.greatest(i, F.col("part")).alias("other")))
    cells = (dealt.join(sizes, ["block", "lead"]).withColumn("part", part)
             .select("block", "lead", "__bits", F.explode(others).alias("pair"))
             .select(F.xxhash64("block", "lead", "pair.one", "pair.other").alias("cell"), "__bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints_ in _groups(batches):
            a, b = forest(prints_, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each cell, from rows sorted by cell."""
    held, cell = [], None
    for batch in batches:
        cells, bits = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        for own, part in zip(cells[np.concatenate([[0], cuts])].tolist() if len(cells) else [], np.split(bits, cuts)):
            if own != cell and held:
                yield np.concatenate(held).view(np.uint64)
                held = []
            cell = own
            held.append(part)
    if held:
        yield np.concatenate(held).view(np.uint64)


def forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs tile by tile; link each fingerprint to the first one of its group."""
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    roots = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        rows = prints[i:i + TILE]
        most = counts[i:i + TILE][-1] + max_bits
        for j in range(i, len(prints), TILE):
            if counts[j] > most:
                break
            near = np.bitwise_count(rows[:, None] ^ prints[None, j:j + TILE]) <= max_bits
            one, other = np.nonzero(near)
            join(roots, one + i, other + j)
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def join(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Unite the groups of linked places; ``roots`` leads from each place to its group's first."""
    while True:
        a, b = roots[one], roots[other]
        open_ = a != b
        if not open_.any():
            return
        one, other, a, b = one[open_], other[open_], a[open_], b[open_]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := roots[roots], roots):
            roots[:] = further
