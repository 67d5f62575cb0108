"""Find passages of a benchmark in training documents, and the documents to leave out.

The training words of each slice of documents form one shard with a suffix
array of its own: the places where a test suffix could start, sorted by the
words that follow. Every test suffix is looked up in every shard by binary
search. Neighbouring hits join up to the longest verbatim matches. Shards are
independent, so documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import arrays
from siteledger.session import stored

#: Benchmark text in one broadcast; a larger benchmark is searched block by block, in a pass over the documents each.
BLOCK_BYTES = 8 << 20
#: A training suffix is kept if a test suffix starts with the same words, so many of them.
LEAD = 3

ADDED = ("n_words long, n_hit long, items array<string>, "
         "matches array<struct<item:string,item_word:int,doc_word:int,n_words:int>>, contaminated boolean")
#: What a pass hands on to the next: these columns, the last of which has a byte for each word.
RUNNING = ("items", "matches", "__hit")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", width: int = 10) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    Words are runs of letters and digits (all non-ASCII characters count as
    letters), with A to Z in lower case. A document word is hit if it lies in
    ``width`` consecutive words that an item has too; an item of fewer words
    must occur as a whole. New columns: ``n_words``, ``n_hit``, ``items`` (ids
    with an occurrence, sorted as strings), ``matches`` (the longest verbatim
    matches: where they start in the item and in the document, in words, and
    how many words they have) and ``contaminated``. Null texts have no words;
    an item without an id marks words but is not listed; repeated items count
    once. Existing columns of these names are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    for i in range(count):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(count)) == i).distinct().collect()
        block = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own])
        last = i == count - 1
        docs = _search_block(docs, text, width, block, i == 0, last)
        if not last:
            docs = stored(docs, "benchmark_matches")
            block.destroy()
    return docs


def _search_block(docs: DataFrame, text: str, width: int, block: Broadcast, first: bool, last: bool) -> DataFrame:
    """Add what the documents share with one block of the benchmark to what earlier blocks gave."""
    built: list[TestSuffixes] = []

    def compute(texts: pa.Array, rows: pa.RecordBatch) -> Sequence[pa.Array]:
        data, ends = arrays.buffers(texts)
        data = arrays.LOWER[data]
        starts, stops, owned = arrays.words(data, ends, arrays.ALPHANUMERIC)
        symbols = arrays.word_symbols(data, starts, stops)
        hit = np.zeros(len(symbols), dtype=bool)
        found: list[dict] = [{"items": set(), "matches": []} for _ in range(len(texts))]
        if not first:
            listed, matches, marked = (rows.column(rows.schema.get_field_index(c)) for c in RUNNING)
            hit |= arrays.buffers(marked)[0].astype(bool)
            found = [{"items": set(i), "matches": m} for i, m in zip(listed.to_pylist(), matches.to_pylist())]
        if not built:
            built.append(TestSuffixes(block.value, width))
        hit |= built[0].search(symbols, owned, found)
        hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[owned])
        kind = pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())]))
        out = [pa.array(np.diff(owned)), pa.array(hits), pa.array([sorted(f["items"]) for f in found], pa.list_(pa.string())),
               pa.array([f["matches"] for f in found], kind), pa.array(hits > 0)]
        if not last:
            raw = hit.tobytes()
            out.append(pa.array([raw[a:b] for a, b in zip(owned[:-1].tolist(), owned[1:].tolist())], pa.binary()))
        return out

    return arrays.map_texts(docs, text, ADDED if last else f"{ADDED}, __hit binary", compute, without=() if first else RUNNING)


class TestSuffixes:
    """The windows at which the suffixes of all test items start."""

    __test__ = False  # not a test case for pytest

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.width, self.ids = width, [i for i, _ in items]
        data, ends = arrays.buffers(pa.array([t for _, t in items], pa.string()))
        data = arrays.LOWER[data]
        starts, stops, owned = arrays.words(data, ends, arrays.ALPHANUMERIC)
        symbols = arrays.word_symbols(data, starts, stops)
        sizes = np.diff(owned)
        counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        at = arrays.ranges(owned[:-1], counts)
        item = np.repeat(np.arange(len(items)), counts)
        lengths = np.minimum(sizes, width)[item]
        rows = following(symbols, at, owned[item + 1] if len(item) else at, width)
        # Equal windows are searched once; their owners are kept in order beside them.
        both, inverse = np.unique(np.column_stack([rows, lengths.astype(np.uint64)]), axis=0, return_inverse=True)
        self.rows, self.lengths = both[:, :width], both[:, width].astype(np.int64)
        order = np.argsort(inverse, kind="stable")
        self.item, self.offset = item[order], (at - owned[item])[order] if len(item) else at
        self.owners = np.searchsorted(inverse[order], np.arange(len(both) + 1))
        lead = np.minimum(self.lengths, LEAD)
        self.leads = {n: np.unique(joint(self.rows[lead == n], n)) for n in np.unique(lead).tolist()}

    def search(self, symbols: np.ndarray, owned: np.ndarray, found: list[dict]) -> np.ndarray:
        """Mark the words that lie in a test window, and add items and matches to their documents."""
        hit = np.zeros(len(symbols), dtype=bool)
        wanted = np.zeros(len(symbols), dtype=bool)
        for n, leads in self.leads.items():
            if len(symbols) >= n:
                shifted = np.column_stack([symbols[k:len(symbols) - n + 1 + k] for k in range(n)])
                wanted[:len(shifted)] |= member(joint(shifted, n), leads)
        at = np.flatnonzero(wanted)
        if not len(at):
            return hit
        doc = np.searchsorted(owned, at, side="right") - 1
        rows = following(symbols, at, owned[doc + 1], self.width)
        order = np.lexsort(rows.T[::-1])
        at, doc, rows = at[order], doc[order], rows[order]
        low, high = self._bound(rows, False), self._bound(rows, True)
        query = np.flatnonzero(high > low)
        if not len(query):
            return hit
        times = (high - low)[query]
        place = arrays.ranges(low[query], times)
        query = np.repeat(query, times)
        hit |= arrays.covered(at[place], at[place] + self.lengths[query], len(symbols))
        owners = (self.owners[1:] - self.owners[:-1])[query]
        own = arrays.ranges(self.owners[query], owners)
        place, lengths = np.repeat(place, owners), np.repeat(self.lengths[query], owners)
        self._report(doc[place], at[place] - owned[doc[place]], self.item[own], self.offset[own], lengths, found)
        return hit

    def _bound(self, rows: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of all test windows: the first training suffix not below (or above) each."""
        low, high = np.zeros(len(self.rows), np.int64), np.full(len(self.rows), len(rows))
        inside = np.arange(self.width) < self.lengths[:, None]
        all_ = np.arange(len(self.rows))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(rows) - 1)
            differs = (rows[middle] != self.rows) & inside
            column = differs.argmax(axis=1)
            equal = ~differs[all_, column]
            below = np.where(equal, after, rows[middle, column] < self.rows[all_, column]) & (low < high)
            low, high = np.where(below, middle + 1, low), np.where(below | (low >= high), high, middle)
        return low

    def _report(self, doc, place, item, offset, lengths, found: list[dict]) -> None:
        """Join windows that follow each other in item and document to their longest match."""
        order = np.lexsort([offset, place - offset, item, doc])
        doc, place, item, offset, lengths = (x[order] for x in (doc, place, item, offset, lengths))
        fresh = np.ones(len(doc), dtype=bool)
        fresh[1:] = ((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (np.diff(place - offset) != 0) | (np.diff(offset) != 1))
        begins = np.flatnonzero(fresh)
        ends = np.append(begins[1:], len(doc)) - 1
        for d, i, o, p, n in zip(doc[begins].tolist(), item[begins].tolist(), offset[begins].tolist(), place[begins].tolist(),
                                 (place[ends] + lengths[ends] - place[begins]).tolist()):
            if self.ids[i] is not None:
                found[d]["items"].add(self.ids[i])
            found[d]["matches"].append({"item": self.ids[i], "item_word": o, "doc_word": p, "n_words": n})


def following(symbols: np.ndarray, at: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each place on, zero after the text's end."""
    places = at[:, None] + np.arange(width)
    rows = symbols[np.minimum(places, len(symbols) - 1)] if len(symbols) else np.zeros(places.shape, np.uint64)
    rows[places >= ends[:, None]] = 0
    return rows


def joint(rows: np.ndarray, n: int) -> np.ndarray:
    """One number for the first ``n`` words of each row."""
    total = np.zeros(len(rows), np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + rows[:, k]
    return arrays.mixed(total)


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones; a small table rules most of them out."""
    table = np.zeros(1 << 20, dtype=bool)
    table[known >> np.uint64(44)] = True
    likely = np.flatnonzero(table[values >> np.uint64(44)])
    at = np.minimum(np.searchsorted(known, values[likely]), len(known) - 1)
    out = np.zeros(len(values), dtype=bool)
    out[likely[known[at] == values[likely]]] = True
    return out
