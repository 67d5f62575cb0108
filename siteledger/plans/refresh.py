"""The refresh jobs: stage sites, build and publish ledgers, export, verify.

A full refresh runs these stages in order and stops at the first that fails:
extract sites, extract dictionaries, calculation ledger, point ledger,
exported point ledger, consolidated calculation snapshot, equipment ledger.
All outputs go below one output root:

    <root>/staging/<entity>/site_id=<n>/       staged site tables (text)
    <root>/staging/<dictionary>/               copied dictionaries
    <root>/ledgers/<ledger>/site_id=<n>/       stored ledgers, replaced per site
    <root>/snapshots/<ledger>/snapshot_id=<t>/ published snapshots + _manifest
    <root>/exports/point_ledger_<t>/site_id=<n>/  CSV exports per site
"""

from __future__ import annotations

import datetime as _dt
import logging
from urllib.parse import quote as quote_path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.snapshots import record_source
from siteledger.functions.text import quote
from siteledger.operators import ledgers as L
from siteledger.operators.joins import bounded_broadcast
from siteledger.plans.changelog import (
    compare_published,
    published_baseline,
    published_changes,
    read_sections,
    section_frame,
    write_sections,
)
from siteledger.session import new_run_dir
from siteledger.sinks.tables import (
    COMPRESSION,
    CSV_OPTIONS,
    RECORD_SOURCE,
    export_csv_by_site,
    next_snapshot_time,
    publish_snapshot as publish,
    read_manifest,
    read_site_table,
    read_snapshot,
    read_text,
    replace_site,
    replace_sites,
    site_table_schema,
    write_csv_part,
)
from siteledger.sources.extract import (
    LandingSource,
    extract_dictionaries as copy_dictionaries,
    extract_sites as stage_sites,
    read_staged,
)
from siteledger.sources.tables import DICTIONARIES, SITE_ENTITIES, Tables, scan_site_tables as scan

log = logging.getLogger(__name__)

#: The last heading of the consolidated ledger export: the site a row comes from.
SOURCE_HEADING = "数据来源"


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"refresh stopped at stage {stage!r}: {cause}")
        self.stage = stage


# ------------------------------------------------------------------ building blocks

def staged_tables(spark: SparkSession, staging: str, sites: DataFrame) -> dict[str, DataFrame]:
    """Staged site tables and dictionaries by name, plus the site list."""
    t = {e: read_staged(spark, staging, e) for e in SITE_ENTITIES}
    for d in DICTIONARIES:
        t[d] = spark.read.parquet(f"{staging}/{d}")
    t["sites"] = sites
    return t


def calc_ledger_of(t) -> DataFrame:
    return L.calc_ledger(t["rule_tags"], t["tag_points"], t["data_sources"], t["calc_rules"],
                         t["business_attributes"], t["equipment"], t["workshop_codes"],
                         t["rule_services"], t["interfaces"])


def with_record_source(ledger: DataFrame, sites: DataFrame) -> DataFrame:
    """Append ``record_source`` = ``<site_id>_<site_name>`` as the last column.

    Fails if the ledger already has a column of that name.
    """
    labelled = sites.withColumn("_label", record_source(F.col("site_id"), F.col("site_name")))
    return L.tag_source(ledger, labelled, RECORD_SOURCE, first=False, value="_label")


def export_sites(sites: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """Sites that have an export target and whose extraction fully succeeded."""
    chosen = sites.where(F.col("export_enabled")).select("site_id", "site_name")
    if statuses is not None:
        bad = statuses.where(F.col("status") != "ok").select("site_id").distinct()
        chosen = chosen.join(bad, "site_id", "left_anti")
    return chosen


def export_files(spark: SparkSession, path: str) -> DataFrame:
    """Per site of a CSV export: data files, bytes and data rows read back."""
    df = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path).select("site_id", "_metadata.file_path",
                                                              "_metadata.file_size")
    per_file = df.groupBy("site_id", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows"))


def export_check(spark: SparkSession, path: str, expected: DataFrame, sites: DataFrame) -> DataFrame:
    """Files, bytes and rows read back per exported site against the expected rows."""
    got = export_files(spark, path)
    exp = expected.groupBy("site_id").agg(F.count(F.lit(1)).alias("expected"))
    return (sites.select("site_id").join(got, "site_id", "left").join(exp, "site_id", "left")
            .select("site_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("files", "bytes", "rows", "expected")])
            .withColumn("ok", F.col("rows") == F.col("expected")))


def stamp(now: _dt.datetime | None = None) -> str:
    return (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%d%H%M%S")


# ------------------------------------------------------------------ jobs

def extract_sites(spark: SparkSession, data_dir: str, staging: str | None = None) -> DataFrame:
    """Stage every site's seven tables as text; one status row per entity and site."""
    t = Tables(spark, data_dir)
    staging = staging or f"{new_run_dir(spark, 'extract')}/staging"
    return stage_sites(spark, t.sites, LandingSource(data_dir), staging)


# Dictionary copies: the business-attribute dictionary's id and name take the
# headings the ledger tooling joins on.
DICTIONARY_RENAMES = {"business_attributes": {"id": "业务属性ID", "name": "业务属性名称"}}


def extract_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the workshop-code and business-attribute dictionaries into a
    staging area (types kept, columns renamed and cleaned); one status row
    per dictionary."""
    staging = f"{new_run_dir(spark, 'extract_dictionaries')}/staging"
    t = Tables(spark, data_dir)
    return copy_dictionaries(spark, {d: f"dict_{d}" for d in DICTIONARIES}, lambda name: t[name],
                             staging, DICTIONARY_RENAMES)


def select_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with an export target whose seven extractions all succeeded."""
    t = Tables(spark, data_dir)
    statuses = extract_sites(spark, data_dir)
    return export_sites(t.sites, statuses)


def scan_site_tables(spark: SparkSession, data_dir: str, entity: str = "tag_points",
                     site_ids=(2, 5), columns=("id", "tag_name", "equipment_id")) -> DataFrame:
    """One entity for chosen sites and columns only (example: points of sites 2 and 5)."""
    return scan(Tables(spark, data_dir)[entity], site_ids, columns)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the point ledger twice as immutable snapshots; return the manifest."""
    t = Tables(spark, data_dir)
    store = f"{new_run_dir(spark, 'publish')}/snapshots/point_ledger"
    ledger = L.point_ledger(t.tag_points, t.equipment, t.data_sources)
    first = publish(ledger, store)
    publish(ledger, store)
    check = read_snapshot(spark, store, first["snapshot_id"]).count()
    if check != first["rows"]:
        raise RuntimeError("first snapshot changed after the second publish")
    return read_manifest(spark, store)


def calc_ledger_all(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish the consolidated calculation ledger as a new snapshot (with
    record_source), verify it by reading it back, and return its rows."""
    t = Tables(spark, data_dir)
    store = store or f"{new_run_dir(spark, 'calc_ledger_all')}/snapshots/calc_ledger"
    return publish_calc_ledger(spark, calc_ledger_of(t), t.sites, store)


def readable_sites(ledger: DataFrame, sites: DataFrame) -> list[int]:
    """Sites whose part of a ledger can be computed; the others are logged."""
    good = []
    for row in sites.select("site_id").distinct().orderBy("site_id").collect():  # one row per site
        try:
            ledger.where(F.col("site_id") == row.site_id).write.format("noop").mode("overwrite").save()
            good.append(row.site_id)
        except Exception as err:
            log.error("the ledger of site %s failed and is left out: %s", row.site_id, err)
    return good


def publish_calc_ledger(spark: SparkSession, ledger: DataFrame, sites: DataFrame, store: str,
                        published_at: _dt.datetime | None = None) -> DataFrame:
    """Publish the ledger of all sites (now, or under a given time) and return the stored rows.

    If it cannot be computed as a whole, the sites are tried one by one, and
    those that fail are logged and left out.
    """
    tagged = with_record_source(ledger, sites)
    every = [r.site_id for r in sites.select("site_id").distinct().collect()]  # one row per site
    try:
        info = publish(tagged, store, published_at, site_ids=every)
    except Exception as err:
        log.error("publishing all sites failed, trying each: %s", err)
        good = readable_sites(ledger, sites)
        if not good:
            raise
        info = publish(tagged.where(F.col("site_id").isin(good)), store, next_snapshot_time(spark, store, published_at), site_ids=good)
    sid = info["snapshot_id"]
    stored = read_snapshot(spark, store, sid, schema=site_table_schema(tagged))
    per_file = (stored.select("site_id", "_metadata.file_path", "_metadata.file_size")
                .groupBy("site_id", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows")))
    files = per_file.groupBy("site_id").agg(F.count(F.lit(1)).alias("files"),
                                            F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows"))
    # One row per site: a small report.
    for r in files.orderBy("site_id").collect():
        log.info("snapshot %s site %s: %s files, %s bytes, %s rows", sid, r.site_id, r.files, r.bytes, r.rows)
    return stored.select(F.lit(sid).alias("snapshot_id"), *tagged.columns)


def refresh_and_compare(spark: SparkSession, ledger: DataFrame, sites: DataFrame, store: str) -> DataFrame:
    """Publish a newly built calculation ledger and report what changed since
    the one published before in ``store``.

    The two are compared as published (see
    :func:`siteledger.plans.changelog.published_changes`).
    """
    publish_calc_ledger(spark, ledger, sites, store)
    return published_changes(spark, store, sites)


def daily_run(spark: SparkSession, ledger: DataFrame, sites: DataFrame, root: str,
              published_at: _dt.datetime | None = None) -> DataFrame | None:
    """The day's job: publish the calculation ledger, and report what changed
    since the one published nearest 08:40 the day before.

    Ledgers are published in ``<root>/snapshots``, each later than those before. The sections and their row
    counts are written to ``<root>/changelog/<snapshot>``. Returns the changes
    as written, led by the two snapshots; None if there is nothing to compare with.
    """
    store = f"{root}/snapshots"
    publish_calc_ledger(spark, ledger, sites, store, published_at)
    new = read_manifest(spark, store).orderBy(F.desc("snapshot_ts")).first().snapshot_id
    old = published_baseline(spark, store, new)
    if old is None:
        return None
    changes, left_out = compare_published(spark, store, new, old)
    if left_out:
        log.warning("sites %s are not in both snapshots and were not compared", left_out)
    for r in write_sections(changes, f"{root}/changelog", new).collect():
        log.info("changes from %s to %s: %s %s rows", old, new, r.section, r.rows)
    rows = read_sections(spark, f"{root}/changelog/{new}", section_frame(changes).schema)
    return rows.select(F.lit(new).alias("new_snapshot"), F.lit(old).alias("old_snapshot"), "section", *changes.keys,
                       "field", "old_value", "new_value", "updater", "update_time")


def export_ledger(spark: SparkSession, ledger: DataFrame, sites: DataFrame, root: str, when: str) -> str:
    """Export a calculation ledger for its readers, under the ledger's own headings.

    Below ``<root>/calc_ledger_<when>``, ``sites`` has one part per site, named by
    its id and name, and ``all`` has the rows of every site with the site's name
    in a last column. A part without rows still has its headings. An export
    never replaces another one: an existing folder is an error.
    """
    folder = f"{root}/calc_ledger_{when}"
    headings = {c.name: c.heading for c in L.CALC_LEDGER_SPEC.columns}
    order = list(headings.values())
    named = L.tag_source(ledger, sites, SOURCE_HEADING, first=False)
    write_csv_part(L.present_columns(named, headings, [*order, SOURCE_HEADING]), f"{folder}/all")
    for site in sites.select("site_id", "site_name").distinct().collect():  # one row per site
        rows = ledger.where(F.col("site_id") == site.site_id)
        label = quote_path(f"{site.site_id}_{site.site_name}", safe="")
        write_csv_part(L.present_columns(rows, headings, order), f"{folder}/sites/{label}")
    return folder


def export_calc_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and export the calculation ledger of all sites; return the
    consolidated part as read back, under the ledger's column names."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "export_calc_ledger")
    built = calc_ledger_of(t)
    path = new_run_dir(spark, "calc_ledger")
    built.write.partitionBy("site_id").parquet(path, compression=COMPRESSION)  # joined once, then read for every part
    ledger = read_site_table(spark, path, site_table_schema(built))
    folder = export_ledger(spark, ledger, t.sites, f"{root}/exports", stamp())
    back = read_text(spark.read.options(**CSV_OPTIONS, multiLine="true").csv(f"{folder}/all"))
    names = {c.heading: c.name for c in L.CALC_LEDGER_SPEC.columns} | {SOURCE_HEADING: "site_name"}
    return back.select(*[F.col(quote(heading)).alias(name) for heading, name in names.items()])


def point_exports(spark: SparkSession, t, root: str, when: str, statuses: DataFrame | None = None):
    """Write the exported point ledger of export sites as CSV; return the
    folder, the exported rows and the export sites."""
    sites = export_sites(t["sites"], statuses)
    rows = L.point_ledger_export(t["tag_points"], t["equipment"], t["data_sources"])
    rows = rows.join(sites.select("site_id"), "site_id", "left_semi")
    path, _ = export_csv_by_site(rows, root, "point_ledger", when)
    return path, rows, sites


def point_ledger_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported point ledgers of all export sites in one table, each row
    led by its site's name."""
    t = Tables(spark, data_dir)
    sites = export_sites(t.sites)
    rows = L.point_ledger_export(t.tag_points, t.equipment, t.data_sources)
    rows = rows.join(bounded_broadcast(sites.select("site_id")), "site_id", "left_semi")
    return L.tag_source(rows, t.sites, "site_name", first=True)


def export_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export site's point ledger as headed CSV; rows and files per site."""
    t = Tables(spark, data_dir)
    path, _, sites = point_exports(spark, {n: t[n] for n in ("sites", "tag_points", "equipment",
                                                             "data_sources")},
                                   f"{new_run_dir(spark, 'export')}/exports", stamp())
    got = export_files(spark, path)
    return (sites.select("site_id").join(got, "site_id", "left")
            .select("site_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files")))


def verify_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the point ledger per site, read it back and compare with the expected rows."""
    t = Tables(spark, data_dir)
    tabs = {n: t[n] for n in ("sites", "tag_points", "equipment", "data_sources")}
    path, rows, sites = point_exports(spark, tabs, f"{new_run_dir(spark, 'export')}/exports", stamp())
    return export_check(spark, path, rows, sites)


def equipment_ledger(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every site's equipment in one text table, published as a new version.

    The previous version stays readable until the new one is complete, and
    an unreadable input fails the whole job before anything is published.
    """
    store = store or f"{new_run_dir(spark, 'equipment_ledger')}/snapshots/equipment_ledger"
    return publish_equipment_ledger(spark, Tables(spark, data_dir).equipment, store)


def publish_equipment_ledger(spark: SparkSession, equipment: DataFrame, store: str) -> DataFrame:
    info = publish(L.equipment_ledger(equipment), store)
    return read_snapshot(spark, store, info["snapshot_id"]).select(*L.EQUIPMENT_LEDGER_COLUMNS)


def refresh_all(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the full refresh and return rows per site of the calculation and
    point ledgers plus the equipment ledger's row count."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "refresh")
    sites = t.sites
    site_ids = [r.site_id for r in sites.select("site_id").collect()]
    state: dict = {}

    def run(stage: str, fn):
        log.info("refresh stage %s", stage)
        try:
            state[stage] = fn()
        except Exception as err:
            log.error("refresh stage %s failed: %s", stage, err)
            raise StageFailed(stage, err) from err

    staging = f"{root}/staging"
    run("extract_sites", lambda: stage_sites(spark, sites, LandingSource(data_dir), staging).cache())
    failed = state["extract_sites"].where(F.col("status") != "ok").count()
    if failed:
        raise StageFailed("extract_sites", RuntimeError(f"{failed} site tables failed"))
    run("extract_dictionaries", lambda: copy_dictionaries(
        spark, {d: d for d in DICTIONARIES}, lambda name: t[name], staging))
    absent = [r.dictionary for r in state["extract_dictionaries"].where(F.col("status") != "ok").collect()]
    if absent:
        raise StageFailed("extract_dictionaries", RuntimeError(f"not copied: {', '.join(absent)}"))
    st = staged_tables(spark, staging, sites)

    def store(name: str, ledger: DataFrame) -> DataFrame:
        path = f"{root}/ledgers/{name}"
        replace_sites(ledger, path, site_ids)
        return read_site_table(spark, path, site_table_schema(ledger))

    run("calc_ledger", lambda: store("calc_ledger", calc_ledger_of(st)))
    run("point_ledger", lambda: store("point_ledger", L.point_ledger(
        st["tag_points"], st["equipment"], st["data_sources"])))
    run("point_ledger_export", lambda: point_exports(
        spark, st, f"{root}/exports", stamp(), state["extract_sites"]))
    run("calc_ledger_all", lambda: publish_calc_ledger(
        spark, state["calc_ledger"], sites, f"{root}/snapshots/calc_ledger"))
    run("equipment_ledger", lambda: publish_equipment_ledger(
        spark, st["equipment"], f"{root}/snapshots/equipment_ledger"))

    grid = sites.select("site_id").distinct()
    out = None
    for name in ("calc_ledger", "point_ledger"):
        c = state[name].groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"))
        part = (grid.join(c, "site_id", "left")
                .select(F.lit(name).alias("output"), "site_id",
                        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
        out = part if out is None else out.unionByName(part)
    eq = state["equipment_ledger"].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("equipment_ledger").alias("output"), F.lit(None).cast("int").alias("site_id"),
        F.col("rows").cast("bigint"))
    return out.unionByName(eq)


def refresh_site(spark: SparkSession, data_dir: str, site_id: int = 3, root: str | None = None) -> DataFrame:
    """Rebuild one site's calculation ledger (example: site 3), replace just
    its folder in ``<root>/calc_ledger`` and return its stored rows.

    Only that site's rows are read and computed. Without a root, the ledger of
    all sites is stored in a new folder first.
    """
    t = Tables(spark, data_dir)
    if root is None:
        root = new_run_dir(spark, "refresh_site")
        replace_sites(calc_ledger_of(t), f"{root}/calc_ledger", [r.site_id for r in t.sites.select("site_id").collect()])
    one = {n: (t[n].where(F.col("site_id") == site_id) if n in SITE_ENTITIES else t[n])
           for n in (*SITE_ENTITIES, *DICTIONARIES)}
    ledger = calc_ledger_of(one)
    replace_site(ledger, f"{root}/calc_ledger", site_id)
    stored = read_site_table(spark, f"{root}/calc_ledger", site_table_schema(ledger))
    return stored.where(F.col("site_id") == site_id)
