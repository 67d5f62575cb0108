"""Balance, gapless slots, repeatability and limited movement of the hash ring."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from siteledger.llm.sharding import CELL_BITS, CELLS, assign_shards, ring


def placed(frame, shards: int) -> list:
    return assign_shards(frame, "doc_id", shards, ["size"]).collect()


@pytest.mark.parametrize("shards", [1, 7, 8])
def test_balance_and_slots(spark, shards):
    rows = [(i * 7, i % 5, "old") for i in range(5003)] + [(None, 1, "old")] * 30 + [(5, 5, "old")] * 900
    frame = spark.createDataFrame(rows, "doc_id long, size int, SLOT string").repartition(4)
    found = placed(frame, shards)
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter(r[:2] for r in rows)
    loads = Counter(r.shard for r in found)
    assert set(loads) == set(range(shards))
    assert max(loads.values()) - min(loads.values()) <= 1
    for shard, load in loads.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(load))
    assert sorted(map(str, placed(frame.repartition(3), shards))) == sorted(map(str, found))


def test_one_more_shard_moves_few_rows(spark):
    frame = spark.range(20000).selectExpr("id as doc_id", "1 as size")
    before, after = ({r.doc_id: r.shard for r in placed(frame, n)} for n in (8, 9))
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.35  # one ninth has to move; dealing by remainder would move eight ninths


def test_fewer_rows_than_shards(spark):
    assert sorted(r.shard for r in placed(spark.range(3).selectExpr("id as doc_id", "1 as size"), 8)) == [0, 1, 2]
    assert placed(spark.range(0).selectExpr("id as doc_id", "1 as size"), 8) == []


def test_every_key_takes_the_next_shard_with_room(spark):
    """Against a plain version that walks the ring key by key."""
    frame = spark.range(700).selectExpr("id % 450 as doc_id", "id as size")
    rows = frame.withColumn("place", F.xxhash64("doc_id")).collect()
    cell = {r["size"]: (r.place % 2**64) >> (64 - CELL_BITS) for r in rows}
    owners, room = ring(6), [700 // 6 + (shard < 700 % 6) for shard in range(6)]
    want, late = {}, []
    for r in sorted(rows, key=lambda r: (cell[r["size"]], r.place, r.doc_id, r["size"])):
        clockwise = [s for i in range(CELLS) if (s := owners[(cell[r["size"]] + i) % CELLS]) >= 0]
        if room[clockwise[0]]:
            want[r["size"]] = clockwise[0]
            room[clockwise[0]] -= 1
        else:
            late.append((r["size"], clockwise))
    assert late
    for size, clockwise in late:  # keys that fit their own shard come before those that overflow
        want[size] = next(s for s in clockwise if room[s])
        room[want[size]] -= 1
    assert {r["size"]: r.shard for r in placed(frame, 6)} == want
