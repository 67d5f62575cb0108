"""Laws of the snapshot comparison on generated snapshots."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.functions.keys import fill_keys
from siteledger.operators import diff as D

COLS = "snapshot_name string, base_name string, aggregation_name string, tag_id string, v string, w string"
text = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "未知", "007", "7"]))
row = st.tuples(st.sampled_from([None, "s1", "未知"]), st.sampled_from(["r1", "r2"]),
                st.sampled_from(["1", "2", "3"]), text, text)
snapshot = st.lists(row, max_size=8)


def _frame(spark, old, new):
    return spark.createDataFrame([("old",) + r for r in old] + [("new",) + r for r in new], COLS)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(old=snapshot, new=snapshot)
def test_swap_and_identity_laws(spark, old, new):
    df = _frame(spark, old, new)
    counts = {(r.new_snapshot, r.old_snapshot): r for r in
              D.change_counts(df, [("new", "old"), ("old", "new"), ("new", "new")]).collect()}
    fwd, back, same = counts[("new", "old")], counts[("old", "new")], counts[("new", "new")]
    assert (fwd.added, fwd.removed, fwd.changed_cells) == (back.removed, back.added, back.changed_cells)
    assert (same.added, same.removed, same.changed_cells) == (0, 0, 0)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(old=snapshot, new=snapshot)
def test_applying_the_changelog_gives_the_new_snapshot_when_keys_are_unique(spark, old, new):
    def unique(rows):
        seen, out = set(), []
        for r in rows:
            k = tuple("未知" if x is None else x for x in r[:3])
            if k not in seen:
                seen.add(k)
                out.append(r)
        return out

    old, new = unique(old), unique(new)
    df = _frame(spark, old, new)
    filled = fill_keys(df)
    cols = [c for c in df.columns if c != "snapshot_name"]
    target = filled.where(F.col("snapshot_name") == "old").select(*cols)
    want = filled.where(F.col("snapshot_name") == "new").select(*cols)
    merged = D.merge_changelog(target, D.compare(df, [("new", "old")]))
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in want.collect())
