"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Keys and virtual nodes have places on a ring, and a key belongs to the shard
whose virtual node comes next. No shard takes more than its bound: keys that
find it full continue clockwise to the next shard with room. With the bound at
the mean, shards differ by one row at most, and a change of the number of
shards still leaves most rows where they are.

Only the number of keys in each cell of the ring is brought to the driver.
Their count is fixed, so the driver's work does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring; a virtual node starts at the beginning of one.
CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 128


def assign_shards(rows: DataFrame, key: str, shards: int, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold equally many rows, or one more. Keys may repeat or be null;
    rows with equal keys are told apart by the ``ties`` columns, and where
    these are equal too the rows are interchangeable. Existing columns of the
    new names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.casefold() not in ("shard", "slot")]
    placed = rows.withColumn("__place", F.xxhash64(F.col(f"`{key}`"))).select(
        *kept, "__place", F.shiftrightunsigned("__place", 64 - CELL_BITS).cast("int").alias("__cell"))
    counts = {r["__cell"]: r["count"] for r in placed.groupBy("__cell").count().collect()}
    parts = bounded_loads([counts.get(cell, 0) for cell in range(CELLS)], shards)
    table = rows.sparkSession.createDataFrame(parts, "__own int, __parts array<struct<first:long,shard:int,slot:long>>")
    order = Window.partitionBy("__cell").orderBy("__place", *(F.col(f"`{c}`") for c in (key, *ties)))
    ranked = placed.withColumn("__rank", F.row_number().over(order) - 1)
    # The table has one row per cell at most, whatever the number of keys.
    part = F.element_at(F.filter("__parts", lambda p: p["first"] <= F.col("__rank")), -1)
    return (ranked.join(F.broadcast(table), F.col("__cell") == F.col("__own")).withColumn("__part", part)
            .select(*kept, F.col("__part.shard").alias("shard"),
                    (F.col("__part.slot") + F.col("__rank") - F.col("__part.first")).alias("slot")))


def ring(shards: int) -> list[int]:
    """The shard of each virtual node, by the cell where it starts; -1 where none does."""
    owners = [-1] * CELLS
    for shard in range(shards):
        for node in range(VIRTUAL_NODES):
            cell = xxhash.xxh64_intdigest(f"{shard}/{node}") % CELLS
            while owners[cell] >= 0:
                cell = (cell + 1) % CELLS
            owners[cell] = shard
    return owners


def bounded_loads(counts: list[int], shards: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each cell with keys: which shard takes them, from which rank in the cell and at which slot on."""
    owners = ring(shards)
    nodes = [cell for cell in range(CELLS) if owners[cell] >= 0]
    following, at = [0] * CELLS, 0
    for cell in reversed(range(nodes[-1] + 1)):
        at = cell if owners[cell] >= 0 else at
        following[cell] = at
    following[nodes[-1] + 1:] = [nodes[0]] * (CELLS - nodes[-1] - 1)
    index = {cell: i for i, cell in enumerate(nodes)}

    total = sum(counts)
    bound = [total // shards + (shard < total % shards) for shard in range(shards)]
    load = [0] * shards
    parts: dict[int, list[tuple[int, int, int]]] = {}

    def take(cell: int, first: int, shard: int) -> int:
        taken = min(counts[cell] - first, bound[shard] - load[shard])
        if taken:
            parts.setdefault(cell, []).append((first, shard, load[shard]))
            load[shard] += taken
        return first + taken

    over = []
    for cell, count in enumerate(counts):
        if count and (first := take(cell, 0, owners[following[cell]])) < count:
            over.append((cell, first))
    for cell, first in over:
        node = index[following[cell]]
        while first < counts[cell]:
            node = (node + 1) % len(nodes)
            first = take(cell, first, owners[nodes[node]])
    return list(parts.items())
