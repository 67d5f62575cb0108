"""The snapshot archive, edit bursts that arrive late, and site profiles, against exact results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from siteledger.plans.audit import site_overlap
from siteledger.plans.changelog import archive_snapshots
from siteledger.sinks import archive
from siteledger.streaming.edit_bursts import bursts, follow_edits, latest_bursts
from tests.oracle import spark_bag


def test_archive_restores_snapshots_and_never_changes_what_it_has(spark, odd_dir, tmp_path):
    root = f"{tmp_path}/archive"
    first = archive_snapshots(spark, odd_dir, root).collect()
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    rows = spark.read.parquet(f"{odd_dir}/ledger_snapshots.parquet")
    for r in first[:3]:
        own = rows.where(F.col("snapshot_name") == r.snapshot_name).drop("snapshot_name")
        assert not archive.enter(own, root, r.snapshot_name)
        assert spark_bag(archive.restore(spark, root, r.snapshot_name).select(*own.columns)) == spark_bag(own)
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == files
    assert spark.read.parquet(f"{root}/contents").count() == sum(r.new_contents for r in first)


def test_late_edits_replace_bursts(spark, tmp_path):
    """Edits made up for the test arrive in three shuffled parts, with a restart before each."""
    rng = random.Random(4)
    rows = [(rng.randint(1, 3), rng.randint(1, 9), rng.choice(["ann", "Ann", None]), rng.randint(0, 600)) for _ in range(120)]
    rows += rows[:10] + [(1, 1, "ann", None)]
    frame = spark.createDataFrame(rows, "site_id int, id long, updater string, hour int").select(
        "site_id", "id", "updater", F.expr("timestamp_ntz'1969-12-20 00:00:00' + make_dt_interval(0, hour)").alias("update_time"))
    for n in range(3):
        frame.where(F.pmod(F.xxhash64("*"), F.lit(3)) == n).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rules")
        follow_edits(spark.readStream.schema(frame.schema).parquet(f"{tmp_path}/rules"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    plain = {}
    for who in ("ann", "Ann", None):
        own = sorted({(h, s, i) for s, i, w, h in rows if w == who and h is not None})
        runs = []
        for edit in own:
            if not runs or edit[0] - runs[-1][-1][0] >= 8:
                runs.append([])
            runs[-1].append(edit)
        plain |= {(who, run[0][0]): (run[-1][0], len(run), len({e[1:] for e in run}), sorted({e[1] for e in run})) for run in runs}
    hours = lambda c: F.timestamp_diff("HOUR", F.lit("1969-12-20").cast("timestamp_ntz"), c)
    found = latest_bursts(spark, f"{tmp_path}/out").select("updater", hours(F.col("first_edit")), hours(F.col("last_edit")), "edits", "rules", "sites").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == plain and len(found) == len(plain)


def test_site_overlap_is_close_to_exact_counts(spark, tiny_dir):
    points = spark.read.parquet(f"{tiny_dir}/tag_points.parquet").toPandas()
    rows = site_overlap(spark, tiny_dir).collect()
    sites = sorted(points.site_id.unique())
    assert len(rows) == 8 * len(sites) * (len(sites) - 1) // 2
    for r in rows:
        a, b = (points[points.site_id == s][r.column_name].dropna() for s in (r.site_a, r.site_b))
        total = len(set(a) | set(b))
        assert abs(r.distinct_estimate - total) <= 0.05 * total and abs(r.shared_estimate - len(set(a) & set(b))) <= 0.05 * total
        lengths = sorted([*map(len, a), *map(len, b)])
        if lengths:
            near = max(1, len(lengths) // 100) + 1
            assert r.median_length in lengths[max(0, len(lengths) // 2 - near):len(lengths) // 2 + near]
        else:
            assert r.median_length is None
