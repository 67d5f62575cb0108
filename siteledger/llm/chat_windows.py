"""Format conversations for training, in windows of a limited number of tokens.

A window holds whole turns. It starts with the conversation's system turn and a
limited stretch of the turns before it, both repeated for context, and goes on
with new turns as long as their running token sum leaves room. The loss mask
covers the text of new assistant turns only, so each is learnt once.

The template marks turns with ``<|turn|>`` and ``<|end|>``. Inside roles and
texts a backslash becomes ``\\b`` and ``<|`` becomes ``\\o``, so no text can
close or open a turn, and both can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
WINDOW = "conv_id long, window int, text string, repeated int, loss array<struct<begin:int,end:int>>"
_ESCAPED = {"\\b": "\\", "\\o": "<|", "\\n": "\n"}


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    return text.replace("\\", "\\b").replace("<|", "\\o")


def unescape(text: str) -> str:
    return re.sub(r"\\[bon]", lambda m: _ESCAPED[m[0]], text)


def formatted_turn() -> Column:
    """A turn as it stands in a window, from ``role`` and ``text``. Its tokens are what the turn takes of a budget."""
    def escaped(name: str) -> Column:
        text = F.replace(F.coalesce(name, F.lit("")), F.lit("\\"), F.lit("\\b"))
        return F.replace(text, F.lit("<|"), F.lit("\\o"))

    return F.concat(F.lit(OPEN), F.replace(escaped("role"), F.lit("\n"), F.lit("\\n")), F.lit("\n"), escaped("text"), F.lit(CLOSE + "\n"))


def format_conversations(turns: DataFrame, tokens: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per window of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and the tokens of
    each turn, best counted on :func:`formatted_turn`. Null roles and texts are empty; turns with equal numbers, and
    repeated rows, follow each other by role and text; turns without a number
    come first. At most ``history`` tokens of earlier turns are repeated. A
    turn that is longer than the budget, or does not fit beside the system turn,
    stays whole in a window without other turns; only such windows exceed the budget.
    Other columns are left out.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``repeated`` (how many
    turns at its start were seen before) and ``loss`` (spans of the text, in
    code points).
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for window in _windows(_rows(batches), budget, history):
            held.append(window)
            if len(held) >= 256:
                yield pa.RecordBatch.from_pylist(held, _SCHEMA)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, _SCHEMA)

    return ordered.mapInArrow(run, WINDOW)


_SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
                     ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])

_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 512).columns))


def _windows(rows: Iterator[tuple], budget: int, history: int) -> Iterator[dict]:
    """Read ordered turns once, holding one window and its history."""
    conversation, started = None, False
    system: Turn | None = None
    context: list[Turn] = []
    new: list[Turn] = []
    number = total = opened = 0  # tokens up to here, and up to the window's first new turn
    for conv_id, role, text, tokens in rows:
        turn = Turn(role, text, tokens)
        if not started or conv_id != conversation:
            if new:
                yield _format(conversation, number, context, new)
            conversation, started, number, total, opened = conv_id, True, 0, 0, 0
            system, context, new = (turn if role == "system" else None), [], []
        elif new and total + tokens - opened + sum(t.tokens for t in context) > budget:
            yield _format(conversation, number, context, new)
            # What is repeated has to leave room for the turn that did not fit.
            room = min(history, budget - tokens - (system.tokens if system else 0))
            earlier: list[Turn] = []
            for past in reversed([t for t in context + new if t is not system]):
                room -= past.tokens
                if room < 0:
                    break
                earlier.insert(0, past)
            context, new, number, opened = ([system] if system else []) + earlier, [], number + 1, total
        new.append(turn)
        total += tokens
    if new:
        yield _format(conversation, number, context, new)


def _format(conv_id: int | None, number: int, context: list[Turn], new: list[Turn]) -> dict:
    parts: list[str] = []
    loss, length = [], 0
    for i, turn in enumerate(context + new):
        head, body = f"{OPEN}{escape(turn.role).replace(chr(10), chr(92) + 'n')}\n", escape(turn.text)
        if i >= len(context) and turn.role == "assistant":
            loss.append({"begin": length + len(head), "end": length + len(head) + len(body)})
        parts += [head, body, CLOSE, "\n"]
        length += len(head) + len(body) + len(CLOSE) + 1
    return {"conv_id": conv_id, "window": number, "text": "".join(parts), "repeated": len(context), "loss": loss}


def read_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """The roles and texts of a window, without the repeated ones."""
    turns = [part.removesuffix(CLOSE + "\n").split("\n", 1) for part in text.split(OPEN)[1:]]
    return [(unescape(role), unescape(body)) for role, body in turns[repeated:]]


def read_back(windows: DataFrame) -> DataFrame:
    """Digest each conversation from its windows alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask, as it was before escaping) and
    ``formatted_chars``. Windows are read in order and never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for conv_id, text, repeated, loss in _rows(batches):
            if own is None or conv_id != own["conv_id"]:
                if own is not None:
                    yield _digest(own)
                own = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                       "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
            for role, body in read_turns(text, repeated):
                own["n_turns"] += 1
                own["turns_sha256"].update(f"{role}\n{body}\n".encode())
            for span in loss:
                learnt = unescape(text[span["begin"]:span["end"]])
                own["loss_chars"] += len(learnt)
                own["loss_sha256"].update(learnt.encode())
            own["formatted_chars"] += len(text)
        if own is not None:
            yield _digest(own)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").select("conv_id", "text", "repeated", "loss")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(own: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{k: v.hexdigest() if k.endswith("sha256") else v for k, v in own.items()}], _DIGEST)
