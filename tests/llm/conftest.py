"""Helpers for the tests of text operators."""

from __future__ import annotations

import random

import pytest


def odd_texts() -> list[str | None]:
    """Texts made up for the tests: nulls, empty, blank, very short, long, repeated and non-Latin ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé漢 ,.'") for _ in range(rng.randint(1, 7)))
    long = [" ".join(word() for _ in range(rng.randint(60, 160))) for _ in range(12)]
    mixed = []
    for _ in range(30):
        a, b = rng.sample(long, 2)
        cut, start = rng.randint(0, len(a)), rng.randint(0, len(b))
        mixed.append(a[:cut] + rng.choice(["", " ", "\n\n", "x", "　"]) + b[start:])
    return [None, "", " ", "\t\n", "a", "A a", *long, *mixed, *long[:4], "la " * 400, "la " * 300, "z" * 900, "z" * 700,
            "\x00\x01 \x1c\x85 a b", "😀😀 ok", None, "", "a"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i * 3, text, "x", i) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, N_WORDS string, piece int").repartition(5)
