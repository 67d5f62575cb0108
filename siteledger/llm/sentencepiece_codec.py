"""Encode texts with a SentencePiece model, and decode them again.

The model's pieces cannot cross the start of a marked word: white space, which
the model writes as a marker, and what follows it. So a text's ids are the ids
of its marked words. Each slice of texts is cut into marked words, each
distinct one is segmented once, and the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from siteledger.llm import arrays

MARKER = "▁"
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
#: Distinct marked words that a task remembers between slices.
REMEMBERED = 1 << 18


def encode(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of each whole text, without begin or end ids, as the library gives them.

    ``model`` is a file that the driver reads; executors get its content. Null
    and empty texts have no ids. An existing column named like ``ids`` is
    replaced. A model whose pieces cross marked words, or that changes texts
    before it segments them, is refused.
    """
    content = docs.sparkSession.sparkContext.broadcast(_read(model))
    _check(_processor(content.value))

    tables: list[WordTable] = []

    def compute(texts: pa.Array, _: pa.RecordBatch) -> Sequence[pa.Array]:
        if not tables:
            tables.append(WordTable(_processor(content.value)))
        table = tables[0]
        words: list[str] = []
        counts = []
        for t in texts.to_pylist():
            # The library puts a marker before a text.
            own = MARKED_WORD.findall(" " + t) if t else []
            counts.append(len(own))
            words += own
        place = table.places(words)
        lengths = table.lengths[place]
        flat = table.ids[arrays.ranges(table.starts[place], lengths)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return [arrays.lists(flat, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends]))]

    return arrays.map_texts(docs, text, f"`{ids}` array<int>", compute)


def decode(docs: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the library decodes from each list of ids; null and empty lists give an empty text."""
    content = docs.sparkSession.sparkContext.broadcast(_read(model))
    kept = [c for c in docs.columns if c.casefold() != text.casefold() or c == ids]

    def run(batches):
        processor = _processor(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = part.column(part.schema.get_field_index(ids)).to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([processor.decode(i) if i else "" for i in own], pa.string())],
                                                 names=[*kept, text])

    given = docs.select(*(f"`{c}`" for c in kept))
    return given.mapInArrow(run, T.StructType([*given.schema, T.StructField(text, T.StringType())]))


class WordTable:
    """Distinct marked words and their ids."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor, self.index = processor, {}
        self.ids, self.starts, self.lengths = (np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word's ids are, after adding the words that are new."""
        if len(self.index) > REMEMBERED:
            self.__init__(self.processor)
        new = list(set(words).difference(self.index))
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            # The library adds the first marker itself, but not before an empty text.
            found = self.processor.encode([w[1:] for w in new], num_threads=1)
            alone = [self.processor.piece_to_id(MARKER)]
            found = [f if len(w) > 1 else alone for w, f in zip(new, found)]
            self.lengths = np.concatenate([self.lengths, [len(f) for f in found]]).astype(np.int64)
            self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.int32)])
            self.starts = np.cumsum(self.lengths) - self.lengths
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def _processor(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _check(processor: sentencepiece.SentencePieceProcessor) -> None:
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    if any(crossing.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError("the model has pieces that cross the start of a marked word")
    probe = " ﬁ  Ａ́ \n x "
    if processor.normalize(probe) != (" " + probe).replace(" ", MARKER):
        raise ValueError("the model changes texts before it segments them")
