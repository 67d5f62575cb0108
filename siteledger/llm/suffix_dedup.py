"""Remove byte strings that already occur in an earlier document, by suffix arrays.

Passages that may be repeated are found and settled as in ``repeats``. What is
left are distinct passages that share parts of their bytes. They are dealt out
by anchor, so that equal strings meet in one task, and each task builds an
enhanced suffix array: the sorted suffixes and the common prefix of neighbours.
One scan with a stack turns it into the tree of common-prefix intervals. An
interval is a string with all its occurrences; it is a maximal repeat if the
bytes before them differ.

An anchor inside a widespread passage can have more text around it than one
task can hold. Strings with such an anchor are dealt out by a longer anchor and,
where that is widespread too, one by one, by their whole content. Those that are
widespread themselves would still meet in one task; their smallest document is
found by an aggregation instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import arrays, repeats
from siteledger.llm.substring_dedup import span_arrays

#: Bytes of shared passages for one suffix array; an anchor with more is widespread.
ARRAY_BYTES = 1 << 19
#: Widespread anchors and strings are found in one of so many distinct pieces.
SAMPLE = 64


class Widespread(NamedTuple):
    """Anchors with too much text for one suffix array, longer ones among their strings of which the same
    holds, and strings with such an anchor in very many pieces, with their smallest documents."""

    anchors: np.ndarray
    longer: np.ndarray
    strings: dict[bytes, int]


def remove_repeated_bytes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 50,
                          sketch_bits: int = 28) -> DataFrame:
    """Add ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` to each document.

    A byte of the text's UTF-8 form goes if a string of ``width`` bytes around
    it also starts in a document with a smaller id; ``n_spans`` counts the
    unbroken runs removed. ``kept_bytes`` is binary, as a cut may fall inside a
    character. Null texts are empty. A document without an id is left whole
    and is no earlier occurrence for others; rows that share an id are one
    document. Ids are whole numbers. Columns named like the new ones are replaced.
    """
    sketches = repeats.anchor_sketches(docs, text, "bytes", width, sketch_bits)
    pieces = repeats.stored(repeats.repeated_pieces(docs, text, doc_id, "bytes", width, sketches), "passages")
    firsts = repeats.stored(repeats.distinct_pieces(pieces), "distinct_passages")
    shared = repeats.shared_anchors(firsts, "body", "bytes", width, sketch_bits)
    spans = repeats.settle(pieces, firsts, _earlier_strings(firsts, width, widespread(pieces, width), shared), width)
    return arrays.map_texts(repeats.with_spans(docs, text, doc_id, spans, "__spans"), text,
                            "kept_bytes binary, n_bytes long, n_removed long, n_spans long", _keep, without=["__spans"])


def _anchored(bodies: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pieces, where each ends, the first byte of every string of ``width`` bytes, and its anchor."""
    data, ends = arrays.buffers(bodies)
    first = repeats.windows(ends, width)
    return data, ends, first, repeats.anchors(arrays.byte_symbols(data), first, width, repeats.ANCHORS["bytes"][0])


def _dealt(data: np.ndarray, first: np.ndarray, least: np.ndarray, width: int, common: Widespread) -> tuple[np.ndarray, np.ndarray]:
    """What each string is dealt out by, its anchor or a longer one, and whether that is widespread as well."""
    wide = _among(least, common.anchors)
    if not wide.any():
        return least, wide
    longer = repeats.anchors(arrays.byte_symbols(data, 2), first, width, repeats.ANCHORS["bytes"][1])
    return np.where(wide, longer, least), wide & _among(longer, common.longer)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def widespread(pieces: DataFrame, width: int) -> Broadcast:
    """Find what would overfill a task, from a sample of the distinct pieces."""
    context = pieces.sparkSession.sparkContext
    sample = pieces.filter(F.xxhash64("piece") % SAMPLE == 0).groupBy("piece").agg(F.first("body").alias("body")).select("body")

    def large(known: Widespread) -> np.ndarray:
        """What has too much text among the strings whose anchors are known to be widespread, or all at first."""
        def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in arrays.slices(batches, "body"):
                data, _, first, least = _anchored(part.column(0), width)
                among = _among(least, known.anchors) if len(known.anchors) else np.ones(len(first), dtype=bool)
                key, _ = _dealt(data, first, least, width, known)
                at = np.flatnonzero(repeats.changes(key, first))
                size = np.diff(np.append(at, len(first))) + width - 1
                yield pa.RecordBatch.from_arrays([pa.array(key[at].view(np.int64)[among[at]]), pa.array(size[among[at]])], names=["anchor", "size"])

        total = sample.mapInArrow(sizes, "anchor long, size long").groupBy("anchor").agg(F.sum("size").alias("size"))
        found = np.array([r.anchor for r in total.filter(F.col("size") * SAMPLE > ARRAY_BYTES).collect()], np.int64).view(np.uint64)
        found.sort()
        return found

    none = np.zeros(0, np.uint64)
    anchors = large(Widespread(none, none, {}))
    known_anchors = Widespread(anchors, large(Widespread(anchors, none, {})) if len(anchors) else none, {})
    if not len(known_anchors.longer):
        return context.broadcast(known_anchors)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "body"):
            data, _, first, least = _anchored(part.column(0), width)
            raw = data.tobytes()
            found = [raw[a:a + width] for a in first[_dealt(data, first, least, width, known_anchors)[1]].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["string"])

    counted = sample.mapInArrow(strings, "string binary").groupBy("string").count()
    known = {bytes(r.string) for r in counted.filter(F.col("count") * SAMPLE * width > ARRAY_BYTES).collect()}
    if not known:
        return context.broadcast(known_anchors)

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: dict[bytes, int] = {}
        for part in arrays.slices(batches, "body"):
            data, ends, first, least = _anchored(part.column(1), width)
            raw = data.tobytes()
            at = first[_dealt(data, first, least, width, known_anchors)[1]]
            own = part.column(0).to_numpy()[np.searchsorted(ends, at, side="right") - 1]
            for a, doc in zip(at.tolist(), own.tolist()):
                string = raw[a:a + width]
                if string in known:
                    docs[string] = min(doc, docs.get(string, doc))
        yield pa.RecordBatch.from_arrays([pa.array(list(docs), pa.binary()), pa.array(list(docs.values()), pa.int64())],
                                         names=["string", "doc"])

    least_docs = pieces.select("doc", "body").mapInArrow(smallest, "string binary, doc long").groupBy("string").agg(F.min("doc").alias("doc"))
    return context.broadcast(known_anchors._replace(strings={bytes(r.string): r.doc for r in least_docs.collect()}))


def segments(firsts: DataFrame, width: int, common: Broadcast, shared: repeats.Planes = ()) -> DataFrame:
    """Cut distinct pieces into stretches of strings that can only recur under the same ``anchor``.

    Strings whose anchor no other piece has, by the sketch ``shared``, are left out.
    A row without a body says that the ``width`` bytes from ``begin`` on are
    known to be in an earlier document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, planes = common.value, repeats.unpacked(shared)
        for part in arrays.slices(batches, "body"):
            data, ends, first, least = _anchored(part.column(2), width)
            among = repeats.maybe_repeated(arrays.byte_symbols(data), first, width, planes)
            first, least = first[among], least[among]
            dealt, single = _dealt(data, first, least, width, known)
            at = np.flatnonzero(repeats.changes(dealt, first))
            if not len(at):
                continue
            begin, key, single = first[at], dealt[at], single[at]
            count = np.diff(np.append(at, len(first)))
            stop = begin + count + width - 1
            raw = data.tobytes()
            settled = np.zeros(0, np.int64)
            if single.any():
                own = arrays.ranges(begin[single], count[single])
                docs = part.column(1).to_numpy()[np.searchsorted(ends, own, side="right") - 1]
                least_docs = [known.strings.get(raw[a:a + width]) for a in own.tolist()]
                open_ = np.array([d is None for d in least_docs])
                later = own[[d is not None and d < doc for d, doc in zip(least_docs, docs.tolist())]]
                settled = _spaced(later, width)
                own = own[open_]
                begin, stop = np.concatenate([begin[~single], own]), np.concatenate([stop[~single], own + width])
                key = np.concatenate([key[~single], arrays.rolling(arrays.byte_symbols(data), width)[own]])
            bodies = [raw[a:b] for a, b in zip(begin.tolist(), stop.tolist())] + [None] * len(settled)
            begin = np.concatenate([begin, settled])
            row = np.searchsorted(ends, begin, side="right") - 1
            # Settled strings need not meet, so they are spread.
            key = np.concatenate([key, arrays.mixed(least[np.searchsorted(first, settled)] + settled.astype(np.uint64))])
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column(0).take(rows), part.column(1).take(rows),
                                              pa.array(begin - ends[row], pa.int32()), pa.array(bodies, pa.binary())],
                                             names=["anchor", "piece", "doc", "begin", "body"])

    return firsts.mapInArrow(cut, "anchor long, piece binary, doc long, begin int, body binary")


def _spaced(begins: np.ndarray, width: int) -> np.ndarray:
    """Fewer of the strings that begin at the given places, which still cover the same bytes."""
    if not len(begins):
        return begins
    fresh = np.append(True, np.diff(begins) != 1)
    start = np.maximum.accumulate(np.where(fresh, begins, 0))
    return begins[((begins - start) % width == 0) | np.append(fresh[1:], True)]


def _earlier_strings(firsts: DataFrame, width: int, common: Broadcast, shared: repeats.Planes = ()) -> DataFrame:
    """Per distinct piece, the strings that also start in a smaller document."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            row, begin, end = _earlier_spans(rows, width)
            yield pa.RecordBatch.from_arrays([rows.column(1).take(pa.array(row)), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                                             names=["piece", "begin", "end"])

    dealt = segments(firsts, width, common, shared).repartition("anchor").sortWithinPartitions("anchor")
    return (dealt.mapInArrow(search, "piece binary, begin int, end int").groupBy("piece")
            .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows only where the anchor changes, so that all rows of an anchor come together."""
    held: list[pa.RecordBatch] = []  # the rows read so far of the last anchor
    for batch in filter(len, batches):
        anchor = batch.column(0).to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1]))
        if last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif held and held[0].column(0)[0].as_py() != anchor[0]:
            yield pa.concat_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _earlier_spans(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows have bytes of smaller documents, from where in the piece, and up to where.

    Equal segments are settled together, so the suffix array has each once.
    """
    doc, begin = rows.column(2).to_numpy(), rows.column(3).to_numpy().astype(np.int64)
    coded = rows.column(4).dictionary_encode()
    bodies, code = coded.dictionary, coded.indices.fill_null(-1).to_numpy()
    settled, open_ = np.flatnonzero(code < 0), np.flatnonzero(code >= 0)
    code = code[open_]
    _, ends = arrays.buffers(bodies)
    least = np.full(len(bodies), np.iinfo(np.int64).max)
    np.minimum.at(least, code, doc[open_])
    later = doc[open_] > least[code]
    whole = open_[later]
    found = [(settled, begin[settled], begin[settled] + width), (whole, begin[whole], begin[whole] + np.diff(ends)[code[later]])]

    anchor = np.zeros(len(bodies), np.int64)
    anchor[code] = rows.column(0).to_numpy()[open_]
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(size[group] > 1)
    if len(shared):
        body, start, stop = _repeats_of_earlier(bodies.take(pa.array(shared)), least[shared], width)
        # A repeat stands in every piece that has the segment and is of its smallest document.
        order = np.argsort(code[~later], kind="stable")
        first, owned = open_[~later][order], np.searchsorted(code[~later][order], np.arange(len(bodies) + 1))
        times = np.diff(owned)[shared[body]]
        row = first[arrays.ranges(owned[shared[body]], times)]
        found.append((row, begin[row] + np.repeat(start, times), begin[row] + np.repeat(stop, times)))
    row, start, stop = (np.concatenate(x) for x in zip(*found))
    return row, start, stop


def _repeats_of_earlier(bodies: pa.Array, docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats that an earlier document has too: the body, and the first and last place in it."""
    data, ends = arrays.buffers(bodies)
    owner = np.repeat(np.arange(len(bodies)), np.diff(ends))
    suffixes, common = suffix_array(data, ends[owner + 1] - np.arange(len(data)), width)
    if not len(suffixes):
        return suffixes, suffixes, suffixes
    before = np.where(suffixes == ends[owner[suffixes]], -1 - suffixes, data[suffixes - 1].astype(np.int64))
    owned = docs[owner[suffixes]]

    # Neighbours that share at least a string form a run. Most runs are one interval, which needs no tree.
    linked = np.append(common >= width, False)
    common = np.append(common, 0)
    lo = np.flatnonzero(np.append(True, ~linked[:-1]))
    hi = np.append(lo[1:], len(suffixes)) - 1
    longest = np.maximum.reduceat(np.where(linked, common, 0), lo)
    shortest = np.minimum.reduceat(np.where(linked, common, np.iinfo(np.int64).max), lo)
    earliest = np.minimum.reduceat(owned, lo)
    mixed = earliest < np.maximum.reduceat(owned, lo)
    diverse = np.minimum.reduceat(before, lo) < np.maximum.reduceat(before, lo)
    run = np.repeat(np.arange(len(lo)), hi - lo + 1)
    index = np.flatnonzero((mixed & diverse & (longest == shortest))[run] & (owned > earliest[run]))
    length = longest[run[index]]

    found: list[tuple[int, int]] = []
    nested = mixed & (longest > shortest)
    for a, b in zip(lo[nested].tolist(), hi[nested].tolist()):
        own = owned[a:b + 1].tolist()
        found.extend((a + i, n) for i, n in _longest_earlier(interval_tree(common[a:b].tolist(), own, before[a:b + 1].tolist()), own))
    if found:
        index, length = (np.concatenate(x) for x in zip((index, length), np.array(found).T))
    at = suffixes[index]
    begin = at - ends[owner[at]]
    return owner[at], begin, begin + length


def suffix_array(data: np.ndarray, left: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of at least ``least`` bytes; ``left`` has the bytes from each place to its text's end.

    Suffixes are ranked by their first 7 bytes, which fit one number, then by
    14, 28, ... A round sorts only those that are still equal to others and go
    on. The ranks also give the common prefix of neighbours without comparing
    bytes again.
    """
    def following(values: np.ndarray, size: int) -> np.ndarray:
        """The value ``size`` bytes on, 0 after the text's end."""
        out = np.zeros(len(values), np.int64)
        np.copyto(out[:-size], values[size:], where=left[:-size] > size)
        return out

    one = data.astype(np.int64) + 1
    two = one << 9 | following(one, 1)
    four = two << 18 | following(two, 2)
    order, rank = _ranked(four << 27 | following(four, 4) >> 9)
    ranks, size = [(1, one), (2, two), (4, four), (7, rank)], 7
    while size < left.max(initial=0):
        unsettled = np.zeros(len(data), dtype=bool)
        unsettled[rank[left > size]] = True
        unsettled &= np.bincount(rank, minlength=len(data)) > 1
        # In order of rank, each set of equal suffixes keeps its places and is sorted inside them.
        at = np.flatnonzero(unsettled[rank[order]])
        if not len(at):
            break
        own = order[at]
        further = following(rank + 1, size)[own]
        inner, ranked = _ranked(rank[own] * (len(data) + 1) + further)
        rank = rank.copy()
        order[at] = own[inner]
        rank[own] = at[ranked]
        size *= 2
        ranks.append((size, rank))
    places = order[left[order] >= least]
    a, b = places[:-1], places[1:]
    most = np.minimum(left[a], left[b])
    common = np.zeros(len(most), np.int64)
    for size, rank in reversed(ranks):
        open_ = np.flatnonzero(common < most)
        common[open_[rank[a[open_] + common[open_]] == rank[b[open_] + common[open_]]]] += size
    return places, np.minimum(common, most)


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and for each the place in it where its equals begin."""
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.repeat(begins, np.diff(np.append(begins, len(keys))))
    return order, rank


def interval_tree(common: list[int], docs: list[int], before: list[int]) -> list[tuple[int, int, int, int, bool]]:
    """All common-prefix intervals of neighbouring suffixes, outer ones first.

    Each has its first and last suffix, the length they share, their smallest
    document, and whether different bytes precede them.
    """
    intervals: list[tuple[int, int, int, int, bool]] = []
    stack: list[list] = []  # open intervals: length, first suffix, smallest document, the byte before all or None

    def belongs(shared: int, doc: int, byte: int | None) -> bool:
        """Add what has been read to the innermost open interval, if it shares enough."""
        if not stack or stack[-1][0] < shared:
            return False
        top = stack[-1]
        top[2] = min(top[2], doc)
        top[3] = top[3] if top[3] == byte else None
        return True

    for i, (doc, byte) in enumerate(zip(docs, before)):
        shared = common[i] if i < len(common) else 0
        start, held = i, belongs(shared, doc, byte)
        while stack and stack[-1][0] > shared:
            length, start, doc, byte = stack.pop()
            intervals.append((start, i, length, doc, byte is None))
            held = belongs(shared, doc, byte)
        if shared and not held:
            stack.append([shared, start, doc, byte])
    return sorted(intervals, key=lambda x: (x[0], -x[1]))


def _longest_earlier(tree: list[tuple[int, int, int, int, bool]], docs: list[int]) -> Iterator[tuple[int, int]]:
    """For each suffix, the longest maximal repeat that a smaller document shares."""
    path: list[tuple[int, int, int, int, bool]] = []
    leasts: list[int] = []
    at = 0
    for i, doc in enumerate(docs):
        while path and path[-1][1] < i:
            path.pop()
            leasts.pop()
        while at < len(tree) and tree[at][0] == i:
            path.append(tree[at])
            leasts.append(tree[at][3])
            at += 1
        # Inner intervals have fewer suffixes, so their smallest documents only grow.
        deepest = bisect_left(leasts, doc) - 1
        if deepest >= 0 and path[deepest][4]:
            yield i, path[deepest][2]


def _keep(texts: pa.Array, rows: pa.RecordBatch) -> list[pa.Array]:
    data, ends = arrays.buffers(texts)
    raw = data.tobytes()
    kept, removed, runs = [], [], []
    for i, spans in enumerate(span_arrays(rows.column(rows.schema.get_field_index("__spans")))):
        own = raw[ends[i]:ends[i + 1]]
        gone = 0
        count = 0
        if spans is not None:
            mask = arrays.covered(*spans, len(own))
            gone = int(mask.sum())
            count = int(mask[0]) + int((mask[1:] & ~mask[:-1]).sum())
            own = np.frombuffer(own, np.uint8)[~mask].tobytes()
        kept.append(own)
        removed.append(gone)
        runs.append(count)
    return [pa.array(kept, pa.binary()), pa.array(np.diff(ends)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
