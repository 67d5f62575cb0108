"""Baseline choice and the snapshot catalog."""

from __future__ import annotations

import datetime as dt

import pytest

from siteledger.operators import snapshots as S

P = "calc_ledger_"


def _cat(spark, ids):
    df = spark.createDataFrame([(P + i,) for i in ids], "snapshot_name string")
    return S.catalog(df)


@pytest.mark.parametrize("ids,new,old", [
    (["20251130084005", "20251130180000", "20251201084010", "20251201180516"], "20251201180516", "20251130084005"),
    (["20251130083000", "20251130085000", "20251201090000"], "20251201090000", "20251130085000"),
    (["20251201080000", "20251201180000"], "20251201180000", "20251201080000"),
    (["20251101084000", "20251201084000"], "20251201084000", "20251101084000"),
])
def test_pick_baseline_cases(spark, ids, new, old):
    rows = S.pick_baseline(_cat(spark, ids)).collect()
    assert [(r.new_snapshot, r.old_snapshot) for r in rows] == [(P + new, P + old)]


def test_one_valid_name_gives_no_pair(spark):
    assert S.pick_baseline(_cat(spark, ["20251201084000", "20251301084000", "final"])).count() == 0


def test_every_snapshot_gets_its_own_baseline(spark):
    ids = ["20251128084000", "20251129083000", "20251129090000", "20251130120000"]
    got = {r.new_snapshot[-14:]: r.old_snapshot[-14:] for r in S.baselines(_cat(spark, ids)).collect()}
    # 20251129083000's target is 11-28 08:40: only 20251128084000 is earlier.
    assert got == {"20251129083000": "20251128084000", "20251129090000": "20251128084000",
                   "20251130120000": "20251129083000"}


def test_latest_by_name_time(spark):
    got = S.latest(_cat(spark, ["20251201084000", "20251131084000", "20251130235959", "final"])).first()
    assert got.snapshot_name == P + "20251201084000"


def test_consecutive_pairs(spark):
    got = [(r.new_snapshot[-2:], r.old_snapshot[-2:]) for r in
           S.consecutive_pairs(_cat(spark, ["20251201084003", "20251201084001", "20251201084002"]))
           .orderBy("new_snapshot").collect()]
    assert got == [("02", "01"), ("03", "02")]


def test_a_late_snapshot_gets_no_newer_baseline_and_revises_none():
    from siteledger.operators.snapshots import arrival_baselines

    def at(day, hour, minute=0):
        return dt.datetime(2026, 3, day, hour, minute)

    arrived = [("a", at(1, 9)), ("c", at(3, 9)), ("late", at(2, 8, 30)), ("d", at(3, 10))]
    assert arrival_baselines(arrived) == [("c", "a"), ("late", "a"), ("d", "late")]
    # Both are ten minutes from 08:40: the later one is taken.
    assert arrival_baselines([("x", at(1, 8, 30)), ("y", at(1, 8, 50)), ("z", at(2, 7))])[-1] == ("z", "y")
