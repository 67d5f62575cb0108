"""Site extraction: per-site isolation, text staging and replacement."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from siteledger.plans.refresh import StageFailed, publish_calc_ledger, refresh_all
from siteledger.sinks.tables import read_manifest
from siteledger.sources.extract import LandingSource, extract_dictionaries, extract_sites, read_staged


class FlakySource(LandingSource):
    """Reads each site from a landing folder; one site is down."""

    def __init__(self, root: str, down_site: int):
        super().__init__(root)
        self.down_site = down_site

    def read(self, spark, entity, site):
        if site.site_id == self.down_site:
            raise ConnectionError("site unreachable")
        return super().read(spark, entity, site)


def _per_site(source):
    # Hide read_all so the per-site path (as for JDBC sources) is taken.
    class PerSite:
        def read(self, spark, entity, site):
            return source.read(spark, entity, site)
    return PerSite()


def test_a_failed_site_does_not_stop_the_others(spark, tiny_dir):
    sites = spark.read.parquet(os.path.join(tiny_dir, "sites.parquet"))
    staging = tempfile.mkdtemp(prefix="sl-stage-")
    status = extract_sites(spark, sites, _per_site(FlakySource(tiny_dir, 3)), staging,
                           entities=["equipment", "data_sources"], threads=4)
    rows = {(r.entity, r.site_id): (r.status, r.rows_staged) for r in status.collect()}
    assert rows[("equipment", 3)] == ("failed", 0)
    eq = spark.read.parquet(os.path.join(tiny_dir, "equipment.parquet"))
    want = {r.site_id: r["count"] for r in eq.groupBy("site_id").count().collect()}
    for (entity, site), (st, n) in rows.items():
        if site != 3 and entity == "equipment":
            assert st == "ok" and n == want.get(site, 0)
    staged = read_staged(spark, staging, "equipment")
    types = {f.name: f.dataType.simpleString() for f in staged.schema.fields}
    assert types["id"] == "string" and types["site_id"] == "int"
    assert staged.where(F.col("site_id") == 3).count() == 0
    assert staged.count() == eq.where(F.col("site_id") != 3).count()


def test_landing_extraction_stages_every_site_as_text(spark, tiny_dir):
    sites = spark.read.parquet(os.path.join(tiny_dir, "sites.parquet"))
    staging = tempfile.mkdtemp(prefix="sl-stage-")
    status = extract_sites(spark, sites, LandingSource(tiny_dir), staging, entities=["calc_rules"])
    assert {r.status for r in status.collect()} == {"ok"}
    staged = read_staged(spark, staging, "calc_rules")
    assert all(f.dataType.simpleString() == "string" for f in staged.schema.fields if f.name != "site_id")
    src = spark.read.parquet(os.path.join(tiny_dir, "calc_rules.parquet"))
    assert staged.count() == src.count()
    # Re-running replaces, never appends.
    extract_sites(spark, sites, LandingSource(tiny_dir), staging, entities=["calc_rules"])
    assert read_staged(spark, staging, "calc_rules").count() == src.count()


def test_refresh_stops_at_the_failed_stage(spark, tiny_dir):
    data = tempfile.mkdtemp(prefix="sl-data-")
    for name in os.listdir(tiny_dir):
        if name.endswith(".parquet") and name != "workshop_codes.parquet":
            shutil.copy(os.path.join(tiny_dir, name), os.path.join(data, name))
    # Made-up workshop dictionary without its join columns.
    spark.createDataFrame([("x", "y")], "site string, code string").coalesce(1) \
        .write.parquet(os.path.join(data, "workshop_codes.parquet"))
    root = tempfile.mkdtemp(prefix="sl-refresh-")
    with pytest.raises(StageFailed) as err:
        refresh_all(spark, data, root)
    assert err.value.stage == "calc_ledger"
    assert not os.path.exists(os.path.join(root, "snapshots"))


class HalfReadable(FlakySource):
    """A landing folder that can only be read site by site."""

    def read_all(self, spark, entity):
        raise OSError("one file is damaged")

    def read(self, spark, entity, site):
        if site.site_id == self.down_site:
            raise OSError("this site's file is damaged")
        return LandingSource(self.root).read(spark, entity, site)


def test_landed_sites_are_tried_one_by_one_when_one_is_damaged(spark, tiny_dir):
    sites = spark.read.parquet(os.path.join(tiny_dir, "sites.parquet"))
    staging = tempfile.mkdtemp(prefix="sl-stage-")
    status = extract_sites(spark, sites, HalfReadable(tiny_dir, 3), staging, entities=["equipment"]).collect()
    assert [r.site_id for r in status if r.status == "failed"] == [3]
    assert len(status) == 12


def test_a_missing_dictionary_stops_a_new_and_a_repeated_refresh(spark, tiny_dir):
    data = tempfile.mkdtemp(prefix="sl-data-")
    for name in os.listdir(tiny_dir):
        if name.endswith(".parquet") and name != "workshop_codes.parquet":
            shutil.copy(os.path.join(tiny_dir, name), os.path.join(data, name))
    root = tempfile.mkdtemp(prefix="sl-refresh-")
    for _ in ("new", "repeated"):
        with pytest.raises(StageFailed) as err:
            refresh_all(spark, data, root)
        assert err.value.stage == "extract_dictionaries"
        # A copy that an earlier refresh could have left must not be used.
        spark.range(1).write.mode("overwrite").parquet(os.path.join(root, "staging", "workshop_codes"))


def test_dictionary_copies_report_what_went_wrong(spark):
    def read(name):
        if name == "refused":
            raise ConnectionError("login refused")
        return spark.range(2) if name == "codes" else spark.read.parquet(f"/nowhere/{name}")

    staging = tempfile.mkdtemp(prefix="sl-dict-")
    rows = extract_dictionaries(spark, {n: n for n in ("codes", "absent", "refused")}, read, staging).collect()
    assert [(r.dictionary, r.status, r.rows) for r in rows] == [("codes", "ok", 2), ("absent", "missing", 0), ("refused", "failed", 0)]


def test_a_site_whose_ledger_fails_is_left_out_of_the_snapshot(spark):
    store = tempfile.mkdtemp(prefix="sl-store-") + "/s"
    sites = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "site_id int, site_name string")
    ledger = spark.createDataFrame([(1, "1"), (2, "not a number"), (3, "3")], "site_id int, v string") \
        .select("site_id", F.col("v").cast("int").alias("v"))
    got = publish_calc_ledger(spark, ledger, sites, store).collect()
    assert sorted((r.site_id, r.v, r.record_source) for r in got) == [(1, 1, "1_a"), (3, 3, "3_c")]
    assert [r.site_ids for r in read_manifest(spark, store).collect()] == [[1, 3]]
