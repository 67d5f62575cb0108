"""Personal data against plain patterns and exact label probabilities. All addresses and numbers are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from siteledger.llm import personal_data as P
from tests.llm.conftest import odd_texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD, PHONE = "4111 1111-1111 1111", "+1 (555) 010-4477"


def plain_spans(text: str) -> list[tuple]:
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 12 <= len(digits) <= 19 and check,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), m.end(), number))
    return sorted(found, key=lambda s: (s[0], s[2]))


def made_up_texts() -> list[str]:
    rng = random.Random(2)
    parts = ["a.b@c.de", "@", "x@y", "@x.y", ".", "-", " ", "+1", "+49 30 ", "(555)", "10.0.0.255", "256", "1.2.3.4.5", "007", CARD, PHONE, "4111111111111111", "é漢", "ab"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(3000)]


def test_patterns():
    for text in [*made_up_texts(), *(t for t in odd_texts() if t)]:
        assert P.match_patterns(text) == plain_spans(text), text
    assert P.match_patterns("9" * 200_000 + "a" * 200_000 + "@" + "1" * 100_000) == []


def test_beliefs_are_exact_without_loops():
    rng = np.random.default_rng(1)
    field = P.Field(rng.normal(size=(P.SHAPES, P.LABELS)), rng.normal(size=(2, P.LABELS, P.LABELS)))
    words = P.read_words([(0, f"call 12 34 now 567 at {PHONE}", []), (1, "12 a@b", [(3, 6, 0)])])
    links = words.links
    likely = np.zeros((len(words.document), P.LABELS))
    own = words.shapes @ field.shapes
    for labels in itertools.product(range(P.LABELS), repeat=len(own)):
        if any(known and known != label for known, label in zip(words.label, labels)):
            continue
        score = sum(own[i, v] + words.alone[i, 0] * field.pairs[0, 0, v] + words.alone[i, 1] * field.pairs[0, v, 0] for i, v in enumerate(labels) if not words.label[i])
        score += sum(field.pairs[kind, labels[a], labels[b]] for a, b, kind in links)
        likely[np.arange(len(own)), labels] += np.exp(score)
    assert np.allclose(P.beliefs(field, words), likely / likely.sum(axis=1, keepdims=True), atol=2e-3)


def test_found_in_documents(spark):
    """A number that occurs in full is also found where it is cut short or glued to other digits."""
    lines = [f"Write to a{i}.b@mail.example or +1 (5{i % 10}5) 010-4{i:03}, card {CARD}, from 10.0.{i % 250}.7. Item {i} of 300, page {i * 7}." for i in range(300)]
    lines = [f"{line} Again: {line}" for line in lines]
    careless = f"Call {PHONE} now. Or 010-4477 later, on page 12."
    rows = [(i, t, "x") for i, t in enumerate([*lines, careless, careless, None, "", "no digits", *odd_texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, FOUND string").repartition(4)
    field = P.fit(docs)
    found = {r.doc_id: r.found for r in P.find_personal_data(docs, field, certainty=0.5).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert [(s.start, s.end, P.KINDS.index(s.kind)) for s in found[i] if s.pattern] == plain_spans(text or "")
        assert found[i] == sorted(found[i], key=lambda s: (s.start, P.KINDS.index(s.kind)))
    assert [careless[s.start:s.end] for s in found[300]] == [PHONE, "010-4477"] and found[300] == found[301]
    assert all(s.pattern for i in range(300) for s in found[i])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert P.find_personal_data(docs, P.fit(docs)).collect() == []
