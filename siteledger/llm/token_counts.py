"""Count a byte-level BPE tokenizer's tokens with finite-state transducers.

Such a tokenizer first splits a text into chunks (words with their leading
space, numbers, punctuation, white space) and then merges bytes inside each
chunk. The splitting rule is compiled into a deterministic transducer over
character classes: each transition says whether a chunk begins, and a chunk's
end emits the chunk's token count, which the tokenizer gives once per distinct
chunk.

A transducer reads from left to right, but what a stretch of text does to its
states is a map, and maps compose. All possible maps are few and are numbered
in advance. So a slice of texts is cut into columns of equal length, each
column's map is found independently, a parallel prefix scan composes them, and
then every column knows its first state.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers

from siteledger.llm import arrays

#: Character classes. The single letters matter after an apostrophe ('s 't 'm 'd, 're 've, 'll).
END, BLANK, SPACE, NUMBER, APOSTROPHE, OTHER, LETTER, STMD, RV, E, L = range(11)
#: States: a chunk is complete; inside letters, numbers, punctuation; after an
#: opening apostrophe, and after r or v or l behind it; in white space of one
#: character (a blank or another) or of several (by the last one).
FRESH, LETTERS, NUMBERS, OTHERS, QUOTE, QUOTE_RV, QUOTE_L, ONE_BLANK, ONE_SPACE, BLANKS, SPACES = range(11)
#: What a transition says: a chunk begins at this character, at the one before, or at both.
HERE, BEFORE = 1, 2

COLUMN = 64
#: Distinct chunks whose counts a worker remembers.
REMEMBERED = 1 << 19


#: Byte-level vocabularies write each byte as a character: printable bytes as
#: themselves, the others as the characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def transition(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where chunks begin."""
    letter = kind >= LETTER
    opened = {BLANK: ONE_BLANK, SPACE: ONE_SPACE, NUMBER: NUMBERS, APOSTROPHE: QUOTE, OTHER: OTHERS, END: FRESH}.get(kind, LETTERS)
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return FRESH, 0
        following, begins = transition(LETTERS, kind)
        return following, begins | BEFORE
    if kind == END:
        return FRESH, HERE
    if state >= ONE_BLANK and kind in (BLANK, SPACE):
        return (BLANKS if kind == BLANK else SPACES), 0
    if state == QUOTE and kind in (STMD, RV, L):
        return {STMD: FRESH, RV: QUOTE_RV, L: QUOTE_L}[kind], 0
    if state in (ONE_BLANK, BLANKS):  # the last blank belongs to what follows it
        return OTHERS if kind == APOSTROPHE else opened, BEFORE if state == BLANKS else 0
    if state == SPACES:
        return opened, HERE | BEFORE
    if state == LETTERS and letter or state == NUMBERS and kind == NUMBER:
        return state, 0
    if state in (OTHERS, QUOTE) and kind in (APOSTROPHE, OTHER):
        return OTHERS, 0
    return opened, HERE


@lru_cache(maxsize=1)
def _maps() -> tuple[np.ndarray, ...]:
    """Tables of next states and chunk begins, and all maps of states with their compositions."""
    table = np.array([[transition(s, k) for k in range(11)] for s in range(11)], np.uint8)
    single = [tuple(table[:, k, 0].tolist()) for k in range(11)]
    maps = {tuple(range(11)): 0}
    todo = list(maps)
    while todo:
        own = todo.pop()
        for one in single:
            joined = tuple(one[s] for s in own)
            if joined not in maps:
                maps[joined] = len(maps)
                todo.append(joined)
    all_ = np.array(list(maps), np.uint8)
    numbers = {m: i for m, i in maps.items()}
    composed = np.array([[numbers[tuple(b[a].tolist())] for b in all_] for a in all_], np.uint16)
    return table[:, :, 0].copy(), table[:, :, 1].copy(), all_, composed, np.array([numbers[s] for s in single], np.uint16)


def chunk_begins(kinds: np.ndarray) -> np.ndarray:
    """Where chunks begin, given the class of each character (``END`` after each text)."""
    following, begins, maps, composed, single = _maps()
    rows = -(-len(kinds) // COLUMN)
    grid = np.zeros(rows * COLUMN, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, COLUMN).T)
    total = single[grid[0]]
    for kind in grid[1:]:
        total = composed[total, single[kind]]
    step = 1
    while step < rows:
        total[step:] = composed[total[:-step], total[step:]]
        step *= 2
    state = np.full(rows, FRESH, np.uint8)
    state[1:] = maps[total[:-1], FRESH]
    said = np.empty_like(grid)
    for i, kind in enumerate(grid):
        said[i] = begins[state, kind]
        state = following[state, kind]
    said = said.T.reshape(-1)[:len(kinds)]
    here = said & HERE != 0
    here[:-1] |= said[1:] & BEFORE != 0
    return np.flatnonzero(here)


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """The class of every code point, as the tokenizer's own patterns see it."""
    known = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    at = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        marked = normalizers.Replace(Regex(pattern), "\x00").normalize_str(known)
        found = np.frombuffer(marked.encode("utf-32-le"), np.uint32) == 0
        found[0] = False
        classes[at[found]] = kind
    for letters, kind in ((" ", BLANK), ("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
        classes[[ord(c) for c in letters]] = kind
    return classes


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add how many tokens the library gives for each whole text, without added begin or end tokens.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library, read
    by the driver. Its special strings count as one token inside a text, as is
    the library's default. Null and empty texts have no tokens. An existing
    column named like ``count`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((content, character_classes(_check(content)).tobytes()))

    def compute(texts: pa.Array, _: pa.RecordBatch) -> Sequence[pa.Array]:
        return [pa.array(_counter(*shared.value).count([t or "" for t in texts.to_pylist()]))]

    return arrays.map_texts(docs, text, f"`{count}` long", compute)


class Counter:
    """The transducer of one tokenizer, with the counts of the chunks it has met."""

    def __init__(self, content: str, classes: bytes):
        self.tokenizer = Tokenizer.from_str(content)
        self.classes = np.frombuffer(classes, np.uint8)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        self.counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        parts, owners = texts, np.arange(len(texts))
        total = np.zeros(len(texts), np.int64)
        if any(special in t for special in self.special for t in texts):
            cut = [self.split.split(t) for t in texts]
            total += [len(c) - 1 for c in cut]
            parts, owners = [p for c in cut for p in c], np.repeat(owners, [len(c) for c in cut])
        joined = "\n".join(parts) + "\n"
        kinds = self.classes[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        kinds[ends] = END
        begins = chunk_begins(kinds)
        stops = begins[1:].tolist()
        chunks = [joined[a:b] for a, b in zip(begins.tolist(), [*stops, len(joined)])]
        counts = self._counts(chunks)
        counts[kinds[begins] == END] = 0
        upto = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(begins, ends)]
        np.add.at(total, owners, np.diff(upto, prepend=0))
        return total

    def _counts(self, chunks: list[str]) -> np.ndarray:
        new = list(set(chunks).difference(self.counts))
        if new:
            if len(self.counts) > REMEMBERED:
                self.counts.clear()
                new = list(set(chunks))
            merge = self.tokenizer.model.tokenize
            self.counts.update((c, len(merge(c.encode().decode("latin-1").translate(BYTE_CHARACTERS)))) for c in new)
        return np.fromiter(map(self.counts.__getitem__, chunks), np.int64, len(chunks))


@lru_cache(maxsize=1)
def _counter(content: str, classes: bytes) -> Counter:
    return Counter(content, classes)


def _check(content: str) -> Tokenizer:
    rules = json.loads(content)
    split = rules["pre_tokenizer"] or {}
    plain = rules["normalizer"] is None and rules["post_processor"] is None and rules["truncation"] is None
    if not plain or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
        raise ValueError("only byte-level BPE tokenizers with the standard split are counted")
    tokenizer = Tokenizer.from_str(content)
    added = tokenizer.get_added_tokens_decoder().values()
    if not added or any(t.lstrip or t.rstrip or t.single_word or not t.special for t in added):
        raise ValueError("the tokenizer needs special tokens that match exactly as they are")
    return tokenizer
