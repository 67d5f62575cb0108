"""The snapshot changelog stream: incremental, restartable, equal to batch."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from siteledger.operators import diff as D
from siteledger.operators import snapshots as S
from siteledger.streaming.changelog import read_output, run_changelog_stream


def _batch_changelogs(rows):
    pairs = [tuple(r) for r in S.baselines(S.catalog(rows)).select("new_snapshot", "old_snapshot").collect()]
    out = D.changelog_rows(D.compare(rows, pairs), with_pair=True)
    return Counter(tuple(r) for r in out.select(
        "new_snapshot", "old_snapshot", "section", "base_name", "aggregation_name", "tag_id", "field",
        "old_value", "new_value", "updater", "update_time").collect())


def test_stream_is_incremental_and_matches_batch(spark, tiny_dir):
    rows = spark.read.parquet(os.path.join(tiny_dir, "ledger_snapshots.parquet"))
    names = sorted(r[0] for r in rows.select("snapshot_name").distinct().collect())
    src = tempfile.mkdtemp(prefix="sl-src-")
    work = tempfile.mkdtemp(prefix="sl-work-")
    first, second = names[:4], names[4:]
    rows.where(F.col("snapshot_name").isin(first)).coalesce(1).write.parquet(f"{src}/part1")
    args = (f"{work}/history", f"{work}/out", f"{work}/ck")
    run_changelog_stream(spark, f"{src}/part1", *args, schema=rows.schema)
    done_first = set(r[0] for r in read_output(spark, args[1]).select("new_snapshot").distinct().collect())
    # Restart over the same files: nothing new is processed or duplicated.
    run_changelog_stream(spark, f"{src}/part1", *args, schema=rows.schema)
    assert Counter(tuple(r) for r in read_output(spark, args[1]).collect()) == \
        _batch_changelogs(rows.where(F.col("snapshot_name").isin(first)))
    # A later publish: its file lands in the watched folder.
    rows.where(F.col("snapshot_name").isin(second)).coalesce(1).write.parquet(f"{src}/part2")
    for name in os.listdir(f"{src}/part2"):
        if name.endswith(".parquet"):
            shutil.copy(f"{src}/part2/{name}", f"{src}/part1/later-{name}")
    run_changelog_stream(spark, f"{src}/part1", *args, schema=rows.schema)
    out = read_output(spark, args[1])
    assert set(r[0] for r in out.select("new_snapshot").distinct().collect()) >= done_first
    assert Counter(tuple(r) for r in out.collect()) == _batch_changelogs(rows)


def test_manifest_stream_sees_only_published_snapshots(spark, tiny_dir):
    from siteledger.sinks.tables import publish_snapshot
    from siteledger.streaming.changelog import run_manifest_changelog_stream
    import datetime as dt

    rows = spark.read.parquet(os.path.join(tiny_dir, "ledger_snapshots.parquet"))
    cat = S.valid(S.catalog(rows)).orderBy("snapshot_time").collect()
    store = tempfile.mkdtemp(prefix="sl-store-") + "/ledger"
    work = tempfile.mkdtemp(prefix="sl-work-")
    out, ck = f"{work}/out", f"{work}/ck"

    def publish(r):
        snap = rows.where(F.col("snapshot_name") == r.snapshot_name).drop("snapshot_name", "exported_at")
        publish_snapshot(snap.withColumn("site_id", F.lit(1)), store, published_at=r.snapshot_time)

    for r in cat[:3]:
        publish(r)
    run_manifest_changelog_stream(spark, store, out, ck)
    first = read_output(spark, out).select("new_snapshot").distinct().count()
    for r in cat[3:]:
        publish(r)
    run_manifest_changelog_stream(spark, store, out, ck)
    got = read_output(spark, out)
    assert first == 2
    assert got.select("new_snapshot").distinct().count() == len(cat) - 1
    # Same changes as the batch comparison, with snapshots named by their ids.
    ids = {r.snapshot_name: r.snapshot_time.strftime("%Y%m%d%H%M%S") for r in cat}
    want = Counter()
    for key, n in _batch_changelogs(rows.where(F.col("snapshot_name").isin(list(ids)))).items():
        want[(ids[key[0]], ids[key[1]]) + key[2:]] += n
    assert Counter(tuple(r) for r in got.collect()) == want


def test_a_snapshot_split_over_two_batches_leaves_no_false_differences(spark, tiny_dir):
    from siteledger.streaming.changelog import process_batch

    rows = spark.read.parquet(os.path.join(tiny_dir, "ledger_snapshots.parquet"))
    first = S.valid(S.catalog(rows)).orderBy("snapshot_time").first().snapshot_name
    old = rows.where(F.col("snapshot_name") == first).withColumn("snapshot_name", F.lit("calc_ledger_20260101084000"))
    new = old.withColumn("snapshot_name", F.lit("calc_ledger_20260102084000"))
    early = F.pmod(F.xxhash64("tag_id"), F.lit(2)) == 0
    work = tempfile.mkdtemp(prefix="sl-work-")
    process_batch(old.unionByName(new.where(early)), 0, f"{work}/history", f"{work}/out")
    assert read_output(spark, f"{work}/out").where("section = 'removed'").count() > 0
    process_batch(new.where(~F.coalesce(early, F.lit(False))), 1, f"{work}/history", f"{work}/out")
    assert read_output(spark, f"{work}/out").count() == 0


def test_a_column_that_only_one_snapshot_has_is_no_change(spark, tiny_dir):
    from siteledger.sinks.tables import publish_snapshot
    from siteledger.streaming.changelog import run_manifest_changelog_stream
    import datetime as dt

    rows = spark.read.parquet(os.path.join(tiny_dir, "ledger_snapshots.parquet"))
    first = S.valid(S.catalog(rows)).orderBy("snapshot_time").first().snapshot_name
    snap = rows.where(F.col("snapshot_name") == first).drop("snapshot_name", "exported_at").withColumn("site_id", F.lit(1))
    work = tempfile.mkdtemp(prefix="sl-work-")
    publish_snapshot(snap, f"{work}/store", published_at=dt.datetime(2026, 1, 1, 8, 40))
    publish_snapshot(snap.withColumn("added_column", F.lit("x")), f"{work}/store", published_at=dt.datetime(2026, 1, 2, 8, 40))
    run_manifest_changelog_stream(spark, f"{work}/store", f"{work}/out", f"{work}/ck")
    assert read_output(spark, f"{work}/out").count() == 0
