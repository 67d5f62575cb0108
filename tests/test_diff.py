"""Snapshot comparison: golden cases, laws and the changelog merge."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from siteledger.operators import diff as D

COLS = "snapshot_name string, base_name string, aggregation_name string, tag_id string, " \
       "description string, updater string, update_time string"


def _golden(spark):
    # Made-up ledger rows: one old and one new snapshot.
    old = [("扬州", "R1", "1", "a", "u1", "t1"), ("扬州", "R1", "2", None, "u1", "t1"),
           ("扬州", "R1", "3", "c", "u1", "t1"), ("扬州", "R1", "4", "d", "u1", "t1"),
           (None, "R2", "5", "e", "u1", "t1")]
    new = [("扬州", "R1", "1", "A", "u2", "t2"), ("扬州", "R1", "2", None, "u1", "t1"),
           ("扬州", "R1", "3", None, "u1", "t1"), ("东台", "R1", "4", "d", "u1", "t1"),
           ("未知", "R2", "5", "f", "u1", "t1")]
    rows = [("old",) + r for r in old] + [("new",) + r for r in new]
    return spark.createDataFrame(rows, COLS)


def test_golden_diff(spark):
    cl = D.compare(_golden(spark), [("new", "old")])
    added = [tuple(r) for r in cl.added.select("base_name", "aggregation_name", "tag_id").collect()]
    removed = [tuple(r) for r in cl.removed.select("base_name", "aggregation_name", "tag_id").collect()]
    changed = Counter(tuple(r) for r in cl.changed.select(
        "base_name", "tag_id", "field", "old_value", "new_value", "updater", "update_time").collect())
    assert added == [("东台", "R1", "4")]
    assert removed == [("扬州", "R1", "4")]
    assert changed == Counter({
        ("扬州", "1", "description", "a", "A", "u2", "t2"): 1,
        ("扬州", "1", "updater", "u1", "u2", "u2", "t2"): 1,
        ("扬州", "1", "update_time", "t1", "t2", "u2", "t2"): 1,
        ("扬州", "3", "description", "c", None, "u1", "t1"): 1,
        ("未知", "5", "description", "e", "f", "u1", "t1"): 1,
    })
    counts = D.change_counts(_golden(spark), [("new", "old")]).first()
    assert (counts.added, counts.removed, counts.changed_cells) == (1, 1, 5)


def test_repeated_keys_compare_value_sets(spark):
    rows = [("old", "b", "R", "1", "s1", "u", "t"), ("old", "b", "R", "1", "s2", "u", "t"),
            ("new", "b", "R", "1", "s1", "u", "t"), ("new", "b", "R", "1", "s3", "u", "t"),
            ("new", "b", "R", "1", "s3", "u", "t")]
    cl = D.compare(spark.createDataFrame(rows, COLS), [("new", "old")])
    got = [(r.field, r.old_value, r.new_value) for r in cl.changed.collect()]
    assert got == [("description", '["s1","s2"]', '["s1","s3"]')]


def test_snapshot_never_differs_from_itself(spark):
    df = _golden(spark)
    counts = D.change_counts(df, [("new", "new"), ("old", "old")]).collect()
    assert all((r.added, r.removed, r.changed_cells) == (0, 0, 0) for r in counts)


def test_swapping_sides_swaps_sections(spark):
    df = _golden(spark)
    a = D.compare(df, [("new", "old")])
    b = D.compare(df, [("old", "new")])
    key = ["base_name", "aggregation_name", "tag_id"]
    assert Counter(tuple(r) for r in a.added.select(*key).collect()) == \
        Counter(tuple(r) for r in b.removed.select(*key).collect())
    flip = Counter((r.field, r.new_value, r.old_value) for r in b.changed.collect())
    assert Counter((r.field, r.old_value, r.new_value) for r in a.changed.collect()) == flip


def test_many_pairs_in_one_pass_equal_single_pairs(spark):
    df = _golden(spark).unionByName(
        _golden(spark).where(F.col("snapshot_name") == "new").withColumn("snapshot_name", F.lit("third"))
        .withColumn("description", F.lit("z")))
    both = D.change_counts(df, [("new", "old"), ("third", "new")])
    one = D.change_counts(df, [("third", "new")]).first()
    got = {r.new_snapshot: (r.added, r.removed, r.changed_cells) for r in both.collect()}
    assert got["new"] == (1, 1, 5)
    assert got["third"] == (one.added, one.removed, one.changed_cells)


def test_merge_applies_changelog_and_is_idempotent(spark):
    df = _golden(spark)
    from siteledger.functions.keys import fill_keys

    filled = fill_keys(df)
    cols = [c for c in df.columns if c != "snapshot_name"]
    target = filled.where(F.col("snapshot_name") == "old").select(*cols)
    new = filled.where(F.col("snapshot_name") == "new").select(*cols)
    cl = D.compare(df, [("new", "old")])
    once = D.merge_changelog(target, cl)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in new.collect())
    twice = D.merge_changelog(once, cl)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())


def test_duplicate_keys_counts_distinct_rows(spark):
    rows = [("s", "b", "R", "1", "x", "u", "t"), ("s", "b", "R", "1", "x", "u", "t"),
            ("s", None, "R", "1", "x", "u", "t"), ("s", "b", "R", "2", "x", "u", "t")]
    got = D.duplicate_keys(spark.createDataFrame(rows, COLS)).collect()
    assert [(r.base_name, r.tag_id, r.rows, r.distinct_rows) for r in got] == [("b", "1", 2, 1)]


def test_compared_columns_ignore_drift():
    assert D.compared_columns(["base_name", "a", "b"], ["base_name", "b", "c", "exported_at"]) == ["b"]


def test_separately_stored_snapshots_compare_shared_columns(spark):
    old = spark.createDataFrame([("b", "R", "1", "x", "gone")],
                                "base_name string, aggregation_name string, tag_id string, v string, old_only string")
    new = spark.createDataFrame([("b", "R", "1", "y", "fresh")],
                                "base_name string, aggregation_name string, tag_id string, v string, new_only string")
    cl = D.compare_frames(old, new)
    assert [(r.field, r.old_value, r.new_value) for r in cl.changed.collect()] == [("v", "x", "y")]
    assert cl.added.count() == 0 and cl.removed.count() == 0


def test_report_order(spark):
    rows = spark.createDataFrame(
        [("changed", "b", "R", "1", "w"), ("changed", "b", "R", "1", "v"), ("added", "b", "R", "2", None),
         ("removed", "a", "R", "9", None)],
        "section string, base_name string, aggregation_name string, tag_id string, field string")
    got = [(r.section, r.field) for r in D.ordered_changelog(rows, ["v", "w"]).collect()]
    assert got == [("added", None), ("removed", None), ("changed", "v"), ("changed", "w")]


def test_rows_of_unchanged_keys_are_left_out_before_whole_rows_are_compared(spark):
    from siteledger.operators.diff import PAIR, differing_keys, with_marked_keys

    # Made-up snapshots: 'b' changes, 'c' goes, 'd' comes, 'e' only repeats.
    rows = spark.createDataFrame([("old", "a", "1"), ("old", "b", "1"), ("old", "c", None), ("old", "e", "1"), ("new", "a", "1"),
                                  ("new", "b", None), ("new", "d", "1"), ("new", "e", "1"), ("new", "e", "1")], "snapshot_name string, k string, v string")
    pair = spark.createDataFrame([("new", "old")], list(PAIR))
    kept = with_marked_keys(rows, ["k"], differing_keys(rows, pair, ["k"], ["v"]))
    assert sorted((r.k, r.snapshot_name) for r in kept.collect()) == [("b", "new"), ("b", "old"), ("c", "old"), ("d", "new")]
