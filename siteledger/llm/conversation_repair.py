"""Repair the structure of conversations with the cheapest edits, by a parallel Viterbi search.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn. Turns can be kept, given another role,
deleted or inserted, at a cost each. Walking backwards over the turns, a vector
holds the least cost of finishing from each state; walking forwards along those
costs gives the cheapest edits.

Long conversations are cut into chunks that start in parallel, each from a
guessed vector. What a turn does to a vector does not depend on a constant
added to all its costs, and after a few turns different vectors mostly differ by
no more than that. So a chunk whose guess was wrong is run again with the
vector that the next chunk arrived at, but only until both runs agree. Where
they never would, as in a conversation of one role only, chunks are run
from all vectors that can occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteledger.llm.repeats import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A conversation is searched in chunks of up to 2**12 turns.
CHUNK_BITS = 12
#: How often wrong guesses are run again before all vectors are tried.
PASSES = 4
#: The place of turns that are inserted at the end.
END = 2**63 - 1

#: States: nothing yet, after the system turn, after a user's, after an assistant's; and where roles lead.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a changed or inserted turn has in each state.
WANTED = "uuau"
COMPLETE = (0, 3)

Vector = tuple[float, ...]


class Costs(NamedTuple):
    """The cost of each edit, and of a truncated turn that stays; inserting may not be free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Search:
    """Steps over single turns, remembered, as few different ones occur.

    A turn is its role's initial, followed by ``!`` if it is truncated.
    """

    def __init__(self, costs: Costs):
        self.costs = costs
        self.end = self._level([0 if s in COMPLETE else float("inf") for s in range(4)])
        self.guess = (0,) * 4
        self.back, self.edit = cache(self._back), cache(self._edit)

    def __reduce__(self) -> tuple:
        return Search, (self.costs,)

    def _with_inserts(self, vector: list[float]) -> list[float]:
        for _ in vector:
            vector = [min(cost, vector[FOLLOWS[s][WANTED[s]]] + self.costs.insert) for s, cost in enumerate(vector)]
        return vector

    def _level(self, vector: list[float]) -> Vector:
        vector = self._with_inserts(vector)
        return tuple(cost - min(vector) for cost in vector)

    def _options(self, after: Vector, turn: str, state: int) -> list[tuple[str, int, float]]:
        """The edits of a turn, the states they lead to, and what each costs from here to the end."""
        stays = self.costs.truncated if turn.endswith("!") else 0
        found = [("D", state, self.costs.delete + after[state])]
        if turn[:1] in FOLLOWS[state]:
            to = FOLLOWS[state][turn[:1]]
            found.append(("K", to, stays + after[to]))
        to = FOLLOWS[state][WANTED[state]]
        return found + [("R" + WANTED[state], to, self.costs.rerole + stays + after[to])]

    def _back(self, after: Vector, turn: str) -> Vector:
        return self._level([min(cost for *_, cost in self._options(after, turn, s)) for s in range(4)])

    def _edit(self, after: Vector, turn: str | None, state: int) -> tuple[list[str], int]:
        """The least of the cheapest edits up to and with a turn (None: the end), and the state after them."""
        if turn is None:
            own = [after[s] if s in COMPLETE else float("inf") for s in range(4)]
        else:
            own = [min(cost for *_, cost in self._options(after, turn, s)) for s in range(4)]
        best, edits = self._with_inserts(own), []
        while True:
            choices = [(e, to) for e, to, cost in self._options(after, turn, state) if cost == best[state]] if turn is not None else []
            if turn is None and own[state] == best[state]:
                return edits, state
            to = FOLLOWS[state][WANTED[state]]
            if best[to] + self.costs.insert == best[state]:
                choices.append(("I" + WANTED[state], to))
            edit, state = min(choices)
            edits.append(edit)
            if edit[0] != "I":
                return edits, state

    def run(self, turns: list[str], after: Vector) -> Vector:
        """The vector before the first turn, for the one after the last."""
        for turn in reversed(turns):
            after = self.back(after, turn)
        return after

    def rerun(self, turns: list[str], guess: Vector, out: Vector, after: Vector) -> Vector:
        """The same, given the result for another vector: stop where both agree."""
        for turn in reversed(turns):
            if guess == after:
                return out
            guess, after = self.back(guess, turn), self.back(after, turn)
        return after

    def trace(self, turns: list[str], after: Vector, state: int) -> tuple[list[list[str]], int]:
        """The edits of each turn from a state on, and the state after the last."""
        vectors = [after]
        for turn in reversed(turns):
            vectors.append(self.back(vectors[-1], turn))
        edits = []
        for turn, vector in zip(turns, reversed(vectors[:-1])):
            own, state = self.edit(vector, turn, state)
            edits.append(own)
        return edits, state

    def vectors(self) -> list[Vector]:
        """All vectors that can occur."""
        known, new = set(), {self.end, self.guess}
        while new:
            known |= new
            new = {self.back(v, role + cut) for v in new for role in "sua-" for cut in ("", "!")} - known
        return sorted(known)


def find_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of ``copies`` and their first ``fault``: blank, duplicate, truncated or none."""
    given = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = given.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("__said", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))
    first = rows.groupBy(F.col("conv_id").alias("__conv"), F.col("__said").alias("__same")).agg(
        F.min("turn").alias("__turn"), F.bool_or(F.col("turn").isNull()).alias("__unnumbered"))
    later = F.col("turn").isNotNull() & (F.col("__unnumbered") | (F.col("turn") > F.col("__turn")))
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(words == "", "blank").when(later, "duplicate").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.join(first, (F.col("__said") == F.col("__same")) & F.col("conv_id").eqNullSafe(F.col("__conv")))
            .select("conv_id", "turn", "role", "text", "copies", fault.alias("fault")))


def in_order(rows: DataFrame) -> DataFrame:
    """Number all turns in order in ``at``. Tasks get ranges of turns, so they share a long conversation."""
    return (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Find the cheapest edits that make every conversation sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Turns follow each other by number, those without one first,
    and turns of one number by role and text. A null role or text counts as one
    space. Blank turns, and turns whose role and text occurred before, have to
    go. Of equally cheap edits, those whose initials come first in order win.

    Returns a row for each edit: ``conv_id``, ``at`` and ``step`` (which order
    the edits), ``edit`` (K keep, R give another role, D delete, I insert),
    ``turn``, ``role``, ``text``, ``new_role``, ``fault``, ``copies`` (how many equal turns
    are deleted at once, else 1) and ``cost``.
    """
    rows = stored(in_order(find_faults(turns)), "turns")
    free = rows.filter("fault is null or fault = 'truncated'")
    initial = F.left("role", F.lit(1))
    symbol = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.when(F.col("fault").isNull(), "").otherwise("!"))
    chunks = (free.select("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk"), F.struct("at", symbol.alias("turn")).alias("turn"))
              .groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    return _edited(rows, stored(find_edits(stored(chunks, "turns"), costs), "turns"), costs)


def _edited(rows: DataFrame, edits: DataFrame, costs: Costs) -> DataFrame:
    """All turns with their edits, and the turns inserted at the end."""
    def once(made: Column) -> Column:
        return F.transform(made, lambda e: F.struct(e.alias("edit"), F.lit(1).cast("long").alias("copies")))

    # Further copies, and turns that have to go, are deleted in one row.
    made = F.coalesce("edits", F.array().cast("array<string>"))
    gone = F.when(F.size(made) == 0, F.col("copies")).otherwise(F.col("copies") - 1)
    deleted = F.filter(F.array(F.struct(F.lit("D").alias("edit"), gone.alias("copies"))), lambda e: e.copies > 0)
    own = edits.select(F.col("at").alias("__at"), "edits")
    body = (rows.join(own, F.col("at") == F.col("__at"), "left")
            .select("conv_id", "at", "turn", "role", "text", "fault", F.size(made).alias("__own"), F.posexplode(F.concat(once(made), deleted)).alias("step", "made")))
    tail = edits.filter(F.col("at") == END).select("conv_id", "at", F.posexplode(once(F.col("edits"))).alias("step", "made"))
    rows = body.unionByName(tail, allowMissingColumns=True)

    edit, wanted, copies = F.left("made.edit", F.lit(1)), F.substring("made.edit", 2, 1), F.col("made.copies")
    given = edit != "I"
    fault = F.when(F.col("__own").between(1, F.col("step")), "duplicate").otherwise(F.col("fault"))
    stays = F.when(F.col("fault") == "truncated", costs.truncated).otherwise(0)
    cost = (F.when(edit == "I", costs.insert).when(edit == "D", costs.delete * copies).when(edit == "R", costs.rerole + stays).otherwise(stays))
    new_role = F.when(edit == "K", F.col("role")).when(wanted == "u", "user").when(wanted == "a", "assistant")
    return rows.select("conv_id", "at", "step", edit.alias("edit"), F.when(given, F.col("turn")).alias("turn"), F.when(given, F.col("role")).alias("role"),
                       F.when(given, F.col("text")).otherwise("").alias("text"), new_role.alias("new_role"),
                       F.when(given, fault).alias("fault"), copies.alias("copies"), cost.cast("long").alias("cost"))


CHUNK = "conv_id long, chunk long, turns array<struct<at:long,turn:string>>"
VECTOR = "array<double>"


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _each(frame: DataFrame, step: Callable[[dict], dict | list[dict] | None], schema: str) -> DataFrame:
    """Apply a function to each row, a few rows at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                found = [step(row) for row in batch.slice(at, 64).to_pylist()]
                found = [r for rows in found for r in (rows if isinstance(rows, list) else [rows])]
                yield pa.RecordBatch.from_pylist(found, arrow)

    arrow = _arrow(schema)
    return frame.mapInArrow(run, schema)


def _turns(row: dict) -> list[str]:
    return [t["turn"] for t in row["turns"]]


def find_edits(chunks: DataFrame, costs: Costs) -> DataFrame:
    """The edits (``edits``) at each turn (``at``), from the turns of each conversation in chunks."""
    search = Search(costs)
    of_conversation = Window.partitionBy("conv_id")
    counted = chunks.withColumn("last", F.max("chunk").over(of_conversation)).withColumn("first", F.min("chunk").over(of_conversation))
    short = counted.filter("first = last").select("conv_id", "chunk", "turns", _vector(search.end).alias("after"), F.lit(0).alias("state"),
                                                  F.lit(True).alias("final"))
    long = stored(counted.filter("first < last"), "turns")
    if not long.isEmpty():
        short = short.unionByName(_stitched(long, search))

    def edit(row: dict) -> list[dict]:
        own = tuple(row["after"])
        edits, state = search.trace(_turns(row), own, row["state"])
        found = [{"conv_id": row["conv_id"], "at": t["at"], "edits": e} for t, e in zip(row["turns"], edits)]
        added = search.edit(search.end, None, state)[0] if row["final"] else []
        return found + ([{"conv_id": row["conv_id"], "at": END, "edits": added}] if added else [])

    return _each(short, edit, "conv_id long, at long, edits array<string>")


def _vector(vector: Vector) -> Column:
    return F.array(*map(F.lit, map(float, vector)))


def _stitched(chunks: DataFrame, search: Search) -> DataFrame:
    """For the chunks of long conversations, the vector after each and the state before it."""
    order = Window.partitionBy("conv_id").orderBy("chunk")
    schema = f"{CHUNK}, last long, first long, after {VECTOR}, before {VECTOR}"

    def start(row: dict) -> dict:
        after = search.end if row["chunk"] == row["last"] else search.guess
        return row | {"after": after, "before": search.run(_turns(row), after)}

    def again(row: dict) -> dict:
        known = row.pop("known")
        if known is None or known == row["after"]:
            return row
        before = search.rerun(_turns(row), tuple(row["after"]), tuple(row["before"]), tuple(known))
        return row | {"after": known, "before": before}

    solved = stored(_each(chunks, start, schema), "turns")
    for _ in range(PASSES):
        known = solved.withColumn("known", F.lead("before").over(order))
        if known.filter("known != after").isEmpty():
            break
        solved = stored(_each(known, again, schema), "turns")
    else:
        solved = _all_vectors(solved, search)

    def leads_to(row: dict) -> dict:
        return row | {"to": [search.trace(_turns(row), tuple(row["after"]), s)[1] for s in range(4)]}

    solved = stored(_each(solved, leads_to, f"{schema}, to array<int>"), "turns")
    states = _chained(solved.select("conv_id", "chunk", "to"), 0)
    return (solved.join(states.toDF("__conv", "__chunk", "state"), F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("chunk") == F.col("__chunk")))
            .select("conv_id", "chunk", "turns", "after", "state", (F.col("chunk") == F.col("last")).alias("final")))


def _all_vectors(solved: DataFrame, search: Search) -> DataFrame:
    """Run each chunk from every vector, and then pick the right ones from the end backwards."""
    vectors = search.vectors()
    number = {v: i for i, v in enumerate(vectors)}
    maps = stored(_each(solved.drop("after", "before"), lambda row: row | {"to": [number[search.run(_turns(row), v)] for v in vectors]},
                        f"{CHUNK}, last long, first long, to array<int>"), "turns")
    backwards = maps.select("conv_id", (-F.col("chunk")).alias("chunk"), "to")
    given = _chained(backwards, number[search.end]).toDF("__conv", "__chunk", "__at")
    after = F.get(F.array(*map(_vector, vectors)), F.col("__at"))
    joined = maps.join(given, F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("chunk") == -F.col("__chunk")))
    return joined.select("conv_id", "chunk", "turns", "last", "first", after.alias("after"), after.alias("before"))


def _chained(maps: DataFrame, start: int) -> DataFrame:
    """Follow a value through the small maps of a conversation's chunks; return what each chunk was given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, value = None, start
        for batch in batches:
            given = []
            for conv_id, chunk, to in zip(*(c.to_pylist() for c in batch.columns)):
                if own != (conv_id,):
                    own, value = (conv_id,), start
                given.append(value)
                value = to[value]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(given, pa.int32())], names=["conv_id", "chunk", "given"])

    return maps.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(run, "conv_id long, chunk long, given int")


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest of what is left.

    ``gaps`` counts numbers missing between the first and the last turn, and
    ``illegal`` neighbouring turns whose roles may not follow each other. The
    digest is over role, colon and text of each turn, joined by line breaks. It
    needs the turns in order, so a conversation is read by one task, a turn at
    a time.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield from batch.slice(at, 256).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conv_id, own in groupby(rows(batches), key=lambda r: r["conv_id"]):
            held.append({"conv_id": conv_id} | _report(own))
            if len(held) == 256:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    schema = _arrow(REPORT)
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").mapInArrow(run, REPORT)


def _report(edits: Iterator[dict]) -> dict:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = distinct = 0
    audit: list[str] = []
    digest, left = hashlib.sha256(), False
    before = lowest = turn = None
    for row in edits:
        audit.append(row["edit"] * row["copies"])
        cost += row["cost"]
        if row["edit"] != "I":
            initial = row["role"][:1]
            illegal += row["copies"] - 1 + (before is not None and (before, initial) not in {("s", "u"), ("u", "a"), ("a", "u")})
            before = initial
            if row["fault"]:
                faults[row["fault"]] += row["copies"]
            if row["turn"] is not None and row["turn"] != turn:
                turn = row["turn"]
                lowest = turn if lowest is None else lowest
                distinct += 1
        if row["edit"] != "D":
            digest.update(f"{chr(10) if left else ''}{row['new_role']}:{row['text']}".encode())
            left = True
    gaps = turn - lowest + 1 - distinct if distinct else 0
    return faults | {"gaps": gaps, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
