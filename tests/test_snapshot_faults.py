"""Snapshot names with impossible times, partly attributed changes, and tables of several files."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from siteledger.functions.snapshots import name_time
from siteledger.operators import diff
from siteledger.streaming.changelog import changelog_stream


def test_seconds_stay_below_sixty(spark):
    names = ["calc_ledger_20261130180559", "calc_ledger_20261130180560"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(name_time(F.col("name")).alias("t")).collect()
    assert [str(r.t) for r in rows] == ["2026-11-30 18:05:59", "None"]


def test_one_audit_column_is_enough(spark):
    rows = spark.createDataFrame([("old", "a", "r", "1", "x", "Kim"), ("new", "a", "r", "1", "y", "Lee")],
                                 "snapshot_name string, base_name string, aggregation_name string, tag_id string, "
                                 "description string, updater string")
    found = diff.changelog_rows(diff.compare(rows, [("new", "old")]), with_pair=True).filter("field = 'description'").collect()
    assert [(r.old_value, r.new_value, r.updater, r.update_time) for r in found] == [("x", "y", "Lee", "")]


def test_stream_reads_a_table_of_several_files(spark, tiny_dir, tmp_path):
    rows = spark.read.parquet(f"{tiny_dir}/ledger_snapshots.parquet")
    rows.repartition(5).write.parquet(str(tmp_path / "several" / "ledger_snapshots.parquet"))
    (tmp_path / "one").mkdir()
    shutil.copy(f"{tiny_dir}/ledger_snapshots.parquet", tmp_path / "one")
    one, several = (sorted(map(str, changelog_stream(spark, str(tmp_path / name)).collect())) for name in ("one", "several"))
    assert one and one == several
