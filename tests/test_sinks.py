"""Stored tables: per-site replacement, snapshots and CSV exports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from siteledger.plans.refresh import export_check
from siteledger.sinks.tables import (
    export_csv_by_site,
    publish_snapshot,
    read_csv_export,
    read_manifest,
    read_site_table,
    read_snapshot,
    replace_site,
    replace_sites,
)

SCHEMA = "site_id int, v string"


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            with open(p, "rb") as fh:
                out[p] = fh.read()
    return out


def test_replace_site_touches_only_that_site(spark):
    root = tempfile.mkdtemp(prefix="sl-") + "/t"
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], SCHEMA)
    replace_sites(df, root, [1, 2, 3, 4])
    before = _files(f"{root}/site_id=1")
    replace_site(spark.createDataFrame([(2, "z")], SCHEMA), root, 2)
    replace_site(spark.createDataFrame([], SCHEMA), root, 3)
    got = sorted(tuple(r) for r in read_site_table(spark, root).collect())
    assert got == [(1, "a"), (2, "z")]
    assert _files(f"{root}/site_id=1") == before


def test_replace_sites_empties_listed_sites_without_rows(spark):
    root = tempfile.mkdtemp(prefix="sl-") + "/t"
    replace_sites(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), root, [1, 2])
    replace_sites(spark.createDataFrame([(1, "x")], SCHEMA), root, [1, 2])
    assert sorted(tuple(r) for r in read_site_table(spark, root).collect()) == [(1, "x")]


def test_snapshots_are_immutable_and_listed_in_the_manifest(spark):
    store = tempfile.mkdtemp(prefix="sl-") + "/s"
    df = spark.createDataFrame([(1, "a"), (3, "c")], SCHEMA)
    a = publish_snapshot(df, store)
    b = publish_snapshot(df.where(F.col("site_id") == 1), store)
    assert a["snapshot_id"] < b["snapshot_id"]
    with pytest.raises(Exception):
        publish_snapshot(df, store, published_at=a["snapshot_ts"])
    man = {r.snapshot_id: (r.site_ids, r.rows) for r in read_manifest(spark, store).collect()}
    assert man == {a["snapshot_id"]: ([1, 3], 2), b["snapshot_id"]: ([1], 1)}
    assert read_snapshot(spark, store, a["snapshot_id"]).count() == 2
    assert read_snapshot(spark, store, a["snapshot_id"], site_id=3).count() == 1


def test_csv_export_keeps_empty_text_and_spaces(spark):
    root = tempfile.mkdtemp(prefix="sl-")
    df = spark.createDataFrame([(1, ""), (1, None), (1, " x "), (2, 'q"uote,')], SCHEMA)
    path, stats = export_csv_by_site(df, root, "t", "20260101000000", max_rows_per_file=2)
    assert stats["rows"] == 4
    back = read_csv_export(spark, path, df.drop("site_id").schema)
    assert sorted((r.site_id, r.v) for r in back.collect() if r.v is not None) == \
        [(1, ""), (1, " x "), (2, 'q"uote,')]
    assert back.where(F.col("v").isNull()).count() == 1
    per_file = back.groupBy("_metadata.file_path").count().collect()
    assert len(per_file) >= 3 and max(r["count"] for r in per_file) <= 2


def test_csv_export_counts_rows_not_lines(spark):
    root = tempfile.mkdtemp(prefix="sl-")
    texts = [(1, "two\nlines"), (1, 'a "quoted"\r\nline\\'), (2, "\\"), (2, '"'), (2, None), (2, "\\N"), (2, "\\\\N")]
    df = spark.createDataFrame(texts, SCHEMA)
    path, _ = export_csv_by_site(df, root, "t", "20260101000000")
    assert sorted(map(str, read_csv_export(spark, path, df.drop("site_id").schema).select("site_id", "v").collect())) == \
        sorted(map(str, df.collect()))
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id int")
    got = export_check(spark, path, df, sites).collect()
    assert sorted((r.site_id, r.rows, r.expected, r.ok) for r in got) == [(1, 2, 2, True), (2, 5, 5, True), (3, 0, 0, True)]


def test_one_site_of_a_snapshot_comes_without_its_source_label(spark):
    store = tempfile.mkdtemp(prefix="sl-") + "/s"
    df = spark.createDataFrame([(1, "a", "1_x"), (2, "b", "2_y")], SCHEMA + ", record_source string")
    info = publish_snapshot(df, store)
    assert read_snapshot(spark, store, info["snapshot_id"]).columns == ["site_id", "v", "record_source"]
    assert [tuple(r) for r in read_snapshot(spark, store, info["snapshot_id"], site_id=2).collect()] == [(2, "b")]


def test_a_failed_publish_does_not_block_the_next(spark):
    store = tempfile.mkdtemp(prefix="sl-") + "/s"
    bad = spark.createDataFrame([(1, "x")], SCHEMA).select("site_id", F.col("v").cast("int").alias("v"))
    with pytest.raises(Exception):
        publish_snapshot(bad, store)
    publish_snapshot(spark.createDataFrame([(1, "a")], SCHEMA), store)
    assert read_manifest(spark, store).count() == 1


def test_ledger_export_has_headed_parts_for_every_site(spark, tmp_path):
    from siteledger.operators.ledgers import CALC_LEDGER_SPEC
    from siteledger.plans.refresh import export_ledger
    from siteledger.sinks.tables import CSV_OPTIONS

    names = CALC_LEDGER_SPEC.names
    odd = ["", None, ' "a", b ', "two\nlines"] + [None] * (len(names) - 4)  # made up: what CSV could lose
    ledger = spark.createDataFrame([(1, *odd), (1, *odd)], "site_id int, " + ", ".join(f"{n} string" for n in names))
    sites = spark.createDataFrame([(1, "North"), (2, "South/East")], "site_id int, site_name string")
    folder = export_ledger(spark, ledger, sites, str(tmp_path), "20260301080000")
    headings = [c.heading for c in CALC_LEDGER_SPEC.columns]

    def part(name):
        return spark.read.options(**CSV_OPTIONS, multiLine="true").csv(f"{folder}/{name}")

    assert part("all").columns == headings + ["数据来源"]
    assert [tuple(r) for r in part("all").collect()] == [(*odd, "North")] * 2
    assert [tuple(r) for r in part("sites/1_North").collect()] == [tuple(odd)] * 2
    assert part("sites/2_South%2FEast").columns == headings and part("sites/2_South%2FEast").isEmpty()
    files = [p.name for p in (tmp_path / "calc_ledger_20260301080000").rglob("part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
