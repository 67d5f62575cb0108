"""Find personal data by patterns, and by a skip-chain conditional random field that spreads what they find.

Patterns miss what is written carelessly: a phone number given in full once and
in part later, or a card number with a letter stuck to it. Here every word with
a digit or an @ gets a label, one of the kinds of personal data or none. Labels
depend on the word's shape, on the labels next to it, and on those of distant
words of the same document that repeat it or share its last digits. As such
links close loops, beliefs are passed along all of them in rounds until they
settle. Words that a pattern covers keep its label, so the others can only be
drawn towards it.

All other words have no label for certain. What they send to their neighbours
never changes, so leaving them out is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import arrays

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is no personal data; the others are the kinds in order.
LABELS = 1 + len(KINDS)
#: What the weights are learnt from, at most: texts looked at, their length, and words with a digit or an @.
SAMPLE_TEXTS, SAMPLE_LENGTH, SAMPLE_WORDS = 50_000, 10_000, 20_000
ROUNDS, SETTLED = 30, 1e-3
#: Links whose messages are computed at a time.
BLOCK = 1 << 16

# Repeats never give back what they took, so no text makes a search slow.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
NO_DIGIT = re.compile("[^0-9]+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Marks around a word that are not part of it.
MARKS = " \t\n\x0b\x0c\r.,;:!?\"'`<>[]{}|/\\#$%&*=~^_"

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    """Whether a number has the check digit of a card."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def match_patterns(text: str) -> list[Span]:
    """All spans that the patterns find, in order of their start and kind."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in LOCAL:
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            end = domain.end()
            found.append((begin, end, 0))
        at = text.find("@", max(at + 1, end))
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NO_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text):
        if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


DIGIT_STEPS = (1, 4, 5, 7, 8, 10, 12, 20)
SHAPES = len(DIGIT_STEPS) + 1 + 5 + 7


def shape(word: str) -> list[int]:
    """Which shapes a word has: how many digits and dots, and what other characters."""
    digits = NO_DIGIT.sub("", word)
    dots = word.count(".")
    marks = ("@" in word, word[:1] == "+", "(" in word or ")" in word, "-" in word, len(digits) == len(word),
             any(c.isalpha() for c in word), len(word) > 24)
    base = len(DIGIT_STEPS) + 1
    return [sum(len(digits) >= s for s in DIGIT_STEPS), base + min(dots, 4), *(base + 5 + i for i, m in enumerate(marks) if m)]


class Words(NamedTuple):
    """Words of one or more documents that may be personal data, and the links between them.

    ``links`` has pairs of words and the kind of each link: 0 next to each
    other, 1 the same word or the same last digits. ``label`` is that of the
    pattern over the word, or 0. ``alone`` tells whether the words before and after have no label for certain.
    """

    document: np.ndarray
    span: np.ndarray
    label: np.ndarray
    shapes: np.ndarray
    alone: np.ndarray
    links: np.ndarray


def read_words(texts: list[tuple[int, str, list[Span]]]) -> Words:
    document, spans, label, shapes, alone, links = [], [], [], [], [], []
    for number, text, known in texts:
        last: dict[tuple[int, str], int] = {}
        before_end, at = -1, 0
        for m in WORD.finditer(text):
            word = m[0].strip(MARKS)
            begin = m.start() + m[0].find(word)
            me = len(document)
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            over = next((s for s in known[at:at + 4] if s[0] < m.end() and s[1] > m.start()), None)
            row = np.zeros(SHAPES, dtype=bool)
            row[shape(word)] = True
            near = before_end >= 0 and not text[before_end:m.start()].strip(" \t\n\x0b\x0c\r")
            if near:
                links.append((me - 1, me, 0))
                alone[-1][1] = False
            document.append(number)
            spans.append((begin, begin + len(word)))
            label.append(over[2] + 1 if over else 0)
            shapes.append(row)
            alone.append([not near, True])
            digits = NO_DIGIT.sub("", word)
            same, similar = (0, word.lower()), (1, digits[-7:])
            if same in last:
                links.append((last[same], me, 1))
            elif len(digits) >= 7 and similar in last:
                links.append((last[similar], me, 1))
            last[same] = last[similar] = me
            before_end = m.end()
    return Words(np.array(document, np.int64), np.array(spans, np.int64).reshape(-1, 2), np.array(label, np.int64),
                 np.array(shapes, dtype=bool).reshape(-1, SHAPES), np.array(alone, dtype=bool).reshape(-1, 2), np.array(links, np.int64).reshape(-1, 3))


class Field(NamedTuple):
    """Weights of labels by shape, and of pairs of labels by kind of link."""

    shapes: np.ndarray
    pairs: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def learn(words: Words, rounds: int = 400, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit the weights so that each word's label is likely, given the labels it is linked to.

    Labels are those of the patterns. Each shape is also shown a few times on
    its own without a label, so that one the patterns never cover is not taken
    for personal data.
    """
    extra = np.repeat(np.eye(SHAPES, dtype=bool), 4, axis=0)
    x = np.concatenate([words.shapes, extra]).astype(float)
    n, label = len(x), np.concatenate([words.label, np.zeros(len(extra), np.int64)])
    alone = np.concatenate([words.alone, np.ones((len(extra), 2), dtype=bool)])
    known = np.eye(LABELS)[label]
    # Labels seen over each kind of link, from its first word (0) and from its second (1).
    seen = np.zeros((2, 2, n, LABELS))
    for kind in range(2):
        a, b = words.links[words.links[:, 2] == kind, :2].T
        np.add.at(seen[kind, 0], b, known[a])
        np.add.at(seen[kind, 1], a, known[b])
    seen[0, 0, alone[:, 0], 0] = seen[0, 1, alone[:, 1], 0] = 1
    own, pairs = np.zeros((SHAPES, LABELS)), np.zeros((2, LABELS, LABELS))
    speed_own, speed_pairs = np.zeros_like(own), np.zeros_like(pairs)
    for _ in range(rounds):
        scores = x @ own + sum(seen[k, 0] @ pairs[k] + seen[k, 1] @ pairs[k].T for k in range(2))
        missed = (known - _softmax(scores)) / n
        speed_own = 0.9 * speed_own + x.T @ missed - decay * own
        slopes = np.array([seen[k, 0].T @ missed + missed.T @ seen[k, 1] for k in range(2)])
        slopes[1:] = (slopes[1:] + slopes[1:].transpose(0, 2, 1)) / 2  # distant words have no order
        speed_pairs = 0.9 * speed_pairs + slopes - decay * pairs
        own, pairs = own + rate * speed_own, pairs + rate * speed_pairs
    return Field(own, pairs)


def beliefs(field: Field, words: Words) -> np.ndarray:
    """How likely each label is for each word, by passing messages over all links until they settle."""
    own = words.shapes @ field.shapes
    own[words.alone[:, 0]] += field.pairs[0][0]
    own[words.alone[:, 1]] += field.pairs[0][:, 0]
    own[words.label > 0] = np.where(np.arange(LABELS) == words.label[words.label > 0, None], 0.0, -1e4)
    if not len(words.links):
        return _softmax(own) if len(own) else own
    a, b, kind = words.links.T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    weights = np.concatenate([field.pairs[:, None], field.pairs.transpose(0, 2, 1)[:, None]], axis=1)
    back = np.arange(len(source)) + np.where(np.arange(len(source)) < len(a), len(a), -len(a))
    kind, way = np.concatenate([kind, kind]), np.repeat([0, 1], len(a))
    sent = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, target, sent)
        new = np.empty_like(sent)
        for at in range(0, len(source), BLOCK):
            part = slice(at, at + BLOCK)
            scores = (total[source[part]] - sent[back[part]])[:, :, None] + weights[kind[part], way[part]]
            top = scores.max(axis=1)
            new[part] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        new -= new.max(axis=1, keepdims=True)
        moved = np.abs(new - sent).max()
        sent = (sent + new) / 2  # half steps keep loops from swinging
        if moved < SETTLED:
            break
    total = own
    np.add.at(total, target, sent)
    return _softmax(total)


def _candidates(texts: pa.Array) -> list[tuple[int, str, list[Span]]]:
    """The texts with a digit or an @, each with its row and what the patterns find."""
    data, ends = arrays.buffers(texts)
    marked = np.append(0, np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40)))
    rows = np.flatnonzero(marked[ends[1:]] > marked[ends[:-1]])
    return [(row, text, match_patterns(text)) for row, text in zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist())]


def fit(docs: DataFrame, text: str = "text") -> Field:
    """Learn the weights from a sample of the texts, bounded by the ``SAMPLE_`` constants."""
    every = max(1, docs.count() // SAMPLE_TEXTS)
    own = docs.select(F.col(f"`{text}`").alias("text")).filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    marked = own.filter((F.length("text") <= SAMPLE_LENGTH) & F.col("text").rlike("[0-9@]")).distinct()
    texts, words = [], 0
    # A text in the sample has at least one such word, so the limit bounds what reaches the driver.
    for row in marked.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_WORDS // 4).collect():
        words += len(WORD.findall(row.text))
        if words > SAMPLE_WORDS:
            break
        texts.append((len(texts), row.text, match_patterns(row.text)))
    return learn(read_words(texts))


def find_personal_data(docs: DataFrame, field: Field, text: str = "text", certainty: float = 0.9) -> DataFrame:
    """Add ``found``, the personal data in each text, to each document.

    Each entry has a ``kind`` (email, ip, card or phone), its ``start`` and
    ``end`` in code points, and ``pattern``: whether a pattern found it, or the
    labels of linked words did, with at least the given certainty. Entries are
    ordered by start and kind. A null text has none. An existing column
    ``found`` is replaced.
    """
    kinds = pa.array(KINDS)

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        known = _candidates(texts)
        found = {row: [(*span, True) for span in spans] for row, _, spans in known}
        words = read_words(known)
        likely = beliefs(field, words)
        label = np.where(words.label > 0, 0, likely.argmax(axis=1)) if len(likely) else words.label
        chosen = np.flatnonzero((label > 0) & (likely.max(axis=1, initial=0) >= certainty))
        joined = {int(b) for a, b, kind in words.links[words.links[:, 2] == 0] if label[a] == label[b]}
        for i in chosen.tolist():
            own = found[int(words.document[i])]
            begin, end = words.span[i].tolist()
            if i in joined and own and not own[-1][3] and own[-1][1] == words.span[i - 1][1]:
                own[-1] = (own[-1][0], end, own[-1][2], False)
            else:
                own.append((begin, end, int(label[i]) - 1, False))
        rows = [sorted(found.get(i, []), key=lambda s: (s[0], s[2])) for i in range(len(texts))]
        flat = [s for row in rows for s in row]
        start, end, kind, pattern = ([s[i] for s in flat] for i in range(4))
        entries = pa.StructArray.from_arrays([kinds.take(pa.array(kind, pa.int32())), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(pattern, pa.bool_())],
                                             names=["kind", "start", "end", "pattern"])
        ends = np.append(0, np.cumsum([len(row) for row in rows]))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)]

    return arrays.map_texts(docs, text, "found array<struct<kind:string,start:int,end:int,pattern:boolean>>", compute)
