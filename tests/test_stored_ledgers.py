"""Ledgers stored under a lasting root."""

from __future__ import annotations

import tempfile
from collections import Counter

from siteledger.operators.ledgers import point_ledger
from siteledger.plans.ledgers import calc_ledger
from siteledger.plans.refresh import calc_ledger_of, refresh_site, with_record_source
from siteledger.sinks.tables import publish_snapshot, read_site_table, replace_site, replace_sites, unsorted_parts
from siteledger.sources.tables import Tables
from tests.test_joins import sorts


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_later_runs_replace_rows_and_one_site_can_be_rebuilt(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="sl-root-")
    stored = calc_ledger(spark, tiny_dir, root)
    whole = _rows(stored)
    assert _rows(calc_ledger(spark, tiny_dir, root)) == whole
    for site in (3, 5):
        replace_site(stored.limit(0), f"{root}/calc_ledger", site)
    rebuilt = _rows(refresh_site(spark, tiny_dir, 3, root))
    assert rebuilt == Counter({r: n for r, n in whole.items() if r[0] == 3}) and rebuilt
    # Site 5 was emptied above and stays so: only site 3 is touched.
    after = _rows(read_site_table(spark, f"{root}/calc_ledger", stored.schema))
    assert after == Counter({r: n for r, n in whole.items() if r[0] != 5})


def test_stored_ledgers_are_packed_tightly(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "site_id int, name string")
    replace_sites(rows, f"{tmp_path}/ledger")
    assert [p.name.endswith(".zstd.parquet") for p in tmp_path.glob("ledger/site_id=1/part-*")] == [True]


def test_published_ledgers_need_no_sorting_by_site(spark, tiny_dir, tmp_path):
    t = Tables(spark, tiny_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for ledger in (with_record_source(calc_ledger_of(t), t.sites), point_ledger(t.tag_points, t.equipment, t.data_sources)):
            assert 0 < sorts(ledger) == sorts(ledger.sortWithinPartitions("site_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    info = publish_snapshot(t.sites, str(tmp_path))
    files = list(tmp_path.glob(f"snapshot_id={info['snapshot_id']}/site_id=*/part-*"))
    assert files and all(p.name.endswith(".zstd.parquet") for p in files)


def test_rows_are_dealt_to_site_files_without_sorting_them(spark, tmp_path):
    spark.range(8).selectExpr("id", "id % 4 AS site_id").createOrReplaceTempView("mixed_sites")
    spark.sql(f"CREATE TABLE by_site (id LONG, site_id LONG) USING parquet PARTITIONED BY (site_id) LOCATION '{tmp_path}/by_site'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO by_site SELECT * FROM mixed_sites").first()[0]
    try:
        assert "Sort [" in plan()
        with unsorted_parts(spark):
            with unsorted_parts(spark):
                assert "Sort [" not in plan()
            assert "Sort [" not in plan()
        assert "Sort [" in plan()
    finally:
        spark.sql("DROP TABLE by_site")


def test_more_sites_than_open_files_are_stored_whole(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    rows = spark.range(90).selectExpr("CAST(id % 45 AS INT) AS site_id", "id AS v")  # more sites than files kept open
    before = spark.conf.get(setting)
    replace_sites(rows, f"{tmp_path}/ledger")
    assert spark.conf.get(setting) == before
    assert _rows(read_site_table(spark, f"{tmp_path}/ledger")) == _rows(rows)
