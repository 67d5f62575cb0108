"""Repaired conversations against a plain version that tries all edits. Turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from siteledger.llm import conversation_repair as R

SPACE = " \t\n\x0b\x0c\r"


def plain_repair(turns: list[tuple], costs: R.Costs) -> dict:
    """Faults and the cheapest edits of one conversation, by trying all edits of each turn."""
    rows = sorted(((t is not None, t, r or " " if r != "" else "", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0], r[1] or 0, r[2], r[3]))
    faults, seen = [], set()
    for _, _, role, text in rows:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i: int, made: str, inserts: int) -> tuple:
        """Cost, initials and turns from a row on; ``made`` is what the roles so far amount to."""
        found = []
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", made):
                found.append((0, "", ()))
        else:
            _, _, role, text = rows[i]
            stays = costs.truncated if faults[i] == "truncated" else 0
            cost, audit, kept = best(i + 1, made, 0)
            found.append((costs.delete + cost, "D" + audit, kept))
            if faults[i] not in ("blank", "duplicate"):
                for name, extra, letter in ((role, 0, "K"), ("user", costs.rerole, "R"), ("assistant", costs.rerole, "R")):
                    if re.fullmatch("s?(ua)*u?", made + name[:1]) and name:
                        cost, audit, kept = best(i + 1, short(made + name[:1]), 0)
                        found.append((extra + stays + cost, letter + audit, ((name, text), *kept)))
        if inserts < 3:
            for name in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", made + name[:1]):
                    cost, audit, kept = best(i, short(made + name[:1]), inserts + 1)
                    found.append((costs.insert + cost, "I" + audit, ((name, ""), *kept)))
        return min(found, default=(float("inf"), "", ()))

    def short(made: str) -> str:
        return made.replace("uaua", "ua")

    cost, audit, kept = best(0, "", 0)
    numbers = [t for _, t, *_ in rows if t is not None]
    initials = [r[2][:1] for r in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum((a, b) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()}


def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(8)
    texts = ["Yes.", "No?", "well", "", " \n", "Is it! ", None, "é漢.", "x" * 50_000 + "."]
    roles = ["user", "assistant", "system", "tool", None, "", "umpire"]
    found = {i: [(rng.choice([None, *range(12)]), rng.choice(roles[:2] if i % 3 else roles), rng.choice(texts) if i % 2 else f"{n}.")
                 for n in range(rng.randint(1, 14))] for i in range(60)}
    found[100] = [(n, "user", f"{n}.") for n in range(61)]
    found[101] = [(n, rng.choice(roles[:3]), f"{n}.") for n in range(90)]
    found[102] = [(1, "user", "again.")] * 30 + [(n, "user", "again.") for n in range(30)]
    found[None] = [(0, "user", "a."), (1, "assistant", "b.")]
    return found


@pytest.mark.parametrize("costs, bits", [(R.Costs(), 12), (R.Costs(), 2), (R.Costs(2, 4, 1, 1), 3)])
def test_repair(spark, monkeypatch, costs, bits):
    monkeypatch.setattr(R, "CHUNK_BITS", bits)
    given = conversations()
    frame = spark.createDataFrame([(c, *t, "x") for c, turns in given.items() for t in turns], "conv_id long, turn int, role string, text string, edit string")
    found = R.repair_report(R.repair_conversations(frame.repartition(6), costs)).collect()
    assert {r.conv_id: r.asDict() for r in found} == {c: {"conv_id": c} | plain_repair(t, costs) for c, t in given.items()}
    assert len(found) == len(given)


def test_no_turns(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert R.repair_report(R.repair_conversations(frame)).collect() == []
