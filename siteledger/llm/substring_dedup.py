"""Remove word passages that already occur in an earlier document.

A window of ``width`` words is a repeat if the same words also start in a
document with a smaller id. A count-min sketch over the corpus first finds the
windows that may occur more than once; only those are then grouped exactly, on
128-bit hashes. The sketch can overestimate but not underestimate a count, so
no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm import arrays, repeats


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 50,
                             sketch_bits: int = 28, layout: bool = False) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to each document.

    Words are runs of characters other than white space, compared as they are.
    ``kept_text`` has the remaining words joined by one space or, with
    ``layout``, as they stood: a cut reaches up to the next word, and the rest of the text stays as it is. Null texts have
    no words; a text shorter than a window keeps all of them. A document
    without an id is left whole and is no earlier occurrence for others. Rows
    that share an id are one document: they never remove each other's words. Ids are whole numbers.
    Columns named like the new ones are replaced.
    """
    sketches = repeats.anchor_sketches(docs, text, "words", width, sketch_bits)
    pieces = repeats.stored(repeats.repeated_pieces(docs, text, doc_id, "words", width, sketches), "passages")
    firsts = repeats.distinct_pieces(pieces)
    spans = repeats.settle(pieces, firsts, _earlier_windows(firsts, width), width)
    return arrays.map_texts(repeats.with_spans(docs, text, doc_id, spans, "__spans"), text,
                            "kept_text string, n_words long, n_removed long", partial(_keep, layout=layout), without=["__spans"])


def _earlier_windows(firsts: DataFrame, width: int) -> DataFrame:
    """Per distinct piece, the windows that also start in a smaller document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "body"):
            data, ends = arrays.buffers(part.column(2))
            starts, stops, owned = arrays.words(data, ends, arrays.NOT_SPACE)
            both = [arrays.rolling(arrays.word_symbols(data, starts, stops, seed), width) for seed in (1, 2)]
            first = repeats.windows(owned, width)
            low, high = (h[first].view(np.int64) for h in both)
            row = np.searchsorted(owned, first, side="right") - 1
            # A window that a piece repeats, as in a list of equal lines, is one row with all its places.
            order = np.lexsort([high, low, row])
            row, low, high, at = row[order], low[order], high[order], (first - owned[row])[order]
            begins = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))[:len(row)])
            rows = pa.array(row[begins])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(rows), part.column(1).take(rows), arrays.lists(at.astype(np.int32), np.diff(np.append(begins, len(row)))),
                pa.array(low[begins]), pa.array(high[begins])], names=["piece", "doc", "places", "low", "high"])

    windows = firsts.mapInArrow(hashed, "piece binary, doc long, places array<int>, low long, high long")
    earlier = F.min("doc").over(Window.partitionBy("low", "high"))
    return (windows.withColumn("first_doc", earlier).filter("first_doc < doc").select("piece", F.explode("places").alias("at"))
            .groupBy("piece").agg(F.collect_list(F.struct(F.col("at").alias("begin"), (F.col("at") + width).alias("end"))).alias("spans")))


def _keep(texts: pa.Array, rows: pa.RecordBatch, layout: bool) -> list[pa.Array]:
    kept, total, removed = [], [], []
    for text, spans in zip(texts.to_pylist(), span_arrays(rows.column(rows.schema.get_field_index("__spans")))):
        whole = (text or "").encode()
        own = whole.split()
        total.append(len(own))
        if spans is not None:
            gone = arrays.covered(*spans, len(own))
            own = [w for w, g in zip(own, gone.tolist()) if not g]
        removed.append(total[-1] - len(own))
        if layout:
            own = [whole if spans is None else _without(whole, gone)]
        kept.append(b" ".join(own).decode())
    return [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """A text without some of its words and the white space after them."""
    data = np.frombuffer(text, np.uint8)
    starts, stops, _ = arrays.words(data, np.array([0, len(data)]), arrays.NOT_SPACE)
    until = np.append(starts[1:], stops[-1:])
    return data[~arrays.covered(starts[gone], until[gone], len(data))].tobytes()


def span_arrays(spans: pa.Array) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """The first and last places of each row's spans; None where there are none."""
    out: list[tuple[np.ndarray, np.ndarray] | None] = []
    for own in spans:
        values = own.values
        out.append((values.field(0).to_numpy(), values.field(1).to_numpy()) if own.is_valid and len(values) else None)
    return out
