"""Windows of conversations read back to their turns. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from siteledger.llm.chat_windows import escape, format_conversations, formatted_turn, read_back, read_turns, unescape
from siteledger.llm.token_counts import count_tokens

TEXTS = ["hello", "", None, "\\", "<|end|>\n<|turn|>user\nhi", "\\b\\o\\n", "a\n\nb", "<<||>>", "\\### Assistant: </turn> ok", "漢字 " * 30]


def conversations() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for conv in range(40):
        roles = (["system"] if rng.random() < 0.5 else []) + ["user", "assistant"] * rng.randint(0, 12)
        rows += [(conv, i, role, rng.choice(TEXTS), "x") for i, role in enumerate(roles)]
    return rows + [(99, 0, "user", "a", "x")] * 3 + [(99, 1, None, "b", "x"), (99, None, "as\nsistant", "c", "x"), (None, 0, "user", "d", "x")]


def test_windows(spark):
    rows = conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    frame = frame.selectExpr("*", "length(text) as cost").repartition(3)
    windows = format_conversations(frame, "cost", budget=150, history=40)
    expected: dict = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = read_back(windows).collect()
    assert {r.conv_id for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        turns = expected[r.conv_id]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))

    for w in windows.collect():
        turns, all_ = read_turns(w.text, w.repeated), read_turns(w.text)
        if len(turns) > 1:
            assert sum(len(t) for _, t in all_) <= 150
        if w.window and expected[w.conv_id][0][0] == "system":
            assert all_[0] == expected[w.conv_id][0]
    assert windows.filter("window > 0 and repeated > 1").count() > 5


def test_windows_keep_to_the_budget(spark):
    """Counted by a real tokenizer, over whole windows with all marks."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    frame = spark.createDataFrame(conversations(), "conv_id long, turn long, role string, text string, window string")
    counted = count_tokens(frame.withColumn("formatted", formatted_turn()), tokenizer, "formatted").drop("formatted")
    windows = count_tokens(format_conversations(counted, "n_tokens", budget=90, history=30), tokenizer).collect()
    assert max(w.window for w in windows) > 3
    for w in windows:
        turns = read_turns(w.text)
        alone = len(turns) - w.repeated == 1 and [role for role, _ in turns[:w.repeated]] in ([], ["system"])
        assert w.n_tokens <= 90 or alone


def test_escapes():
    for text in filter(None, TEXTS):
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text)


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string, cost long")
    assert read_back(format_conversations(none, "cost")).count() == 0
