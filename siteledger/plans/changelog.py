"""Snapshot jobs: catalog, the daily comparison, its reports and history.

The published calculation ledgers live in one table with a
``snapshot_name`` column (``<data_dir>/ledger_snapshots.parquet``). The
daily comparison takes the newest valid snapshot and the one nearest 08:40
on the previous day. Only the chosen pair of names is brought to the driver;
all rows stay distributed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.keys import LEDGER_KEY, SNAPSHOT_COLUMNS, fill_keys as fill_key_parts
from siteledger.functions.snapshots import record_source
from siteledger.functions.text import normalize_cell
from siteledger.operators import diff as D
from siteledger.operators import snapshots as S
from siteledger.operators.field_sets import field_sets
from siteledger.operators.record_keys import record_keys as smallest_keys
from siteledger.session import new_run_dir
from siteledger.sinks import archive
from siteledger.sinks.tables import read_manifest, read_snapshot, unsorted_parts
from siteledger.sources.tables import SNAPSHOT_TABLE, read_table

log = logging.getLogger(__name__)

SECTIONS = ("added", "removed", "changed")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT_TABLE)


def daily_pair(snapshots: DataFrame) -> tuple[str, str]:
    """(new, old) names of the daily comparison; fails with fewer than two
    valid snapshots."""
    row = S.pick_baseline(S.catalog(snapshots)).select("new_snapshot", "old_snapshot").first()
    if row is None:
        raise ValueError("fewer than two valid snapshots: nothing to compare")
    return row.new_snapshot, row.old_snapshot


# ------------------------------------------------------------------ catalog

def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct snapshot name with its name time and the name formatted back."""
    return S.snapshot_times(_snapshots(spark, data_dir))


def baseline_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid snapshot with 08:40 on the calendar day before it."""
    return S.baseline_targets(S.catalog(_snapshots(spark, data_dir)))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot by the time in its name."""
    return S.latest(S.catalog(_snapshots(spark, data_dir)))


def pick_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot and its baseline nearest 08:40 the day before."""
    return S.pick_baseline(S.catalog(_snapshots(spark, data_dir)))


def scan_snapshot(spark: SparkSession, data_dir: str, snapshot: str | None = None,
                  site_id: int | None = 5) -> DataFrame:
    """One snapshot, whole (``site_id=None``) or for one site's sheet, exactly
    as stored. A site's sheet holds the rows whose record_source is
    ``<site_id>_<site name>``. Defaults: the newest valid snapshot, site 5.
    """
    rows = _snapshots(spark, data_dir)
    snapshot = snapshot or S.latest(S.catalog(rows)).first()[0]
    out = rows.where(F.col("snapshot_name") == snapshot)
    if site_id is not None:
        site = spark.read.parquet(f"{data_dir}/sites.parquet").where(F.col("site_id") == site_id).first()
        out = out.where(F.col("record_source") == F.lit(f"{site_id}_{site.site_name}" if site else None))
    return out.drop("snapshot_name", "exported_at")


# ------------------------------------------------------------------ one comparison

def fill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row's record key with NULL parts read as 未知."""
    rows = _snapshots(spark, data_dir).select("snapshot_name", *LEDGER_KEY)
    return fill_key_parts(rows)


def _daily(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None):
    rows = _snapshots(spark, data_dir)
    pair = pair or daily_pair(rows)
    return rows, pair, D.compare(rows, [pair])


def added_records(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """New rows whose record key the old snapshot lacks (daily pair by default)."""
    _, _, cl = _daily(spark, data_dir, pair)
    return cl.added.select(*LEDGER_KEY, "aggregation_code", "updater")


def removed_records(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """Old rows whose record key the new snapshot lacks (daily pair by default)."""
    _, _, cl = _daily(spark, data_dir, pair)
    return cl.removed.select(*LEDGER_KEY, "aggregation_code", "updater")


def common_keys(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """Distinct record keys in both snapshots (daily pair by default)."""
    rows = _snapshots(spark, data_dir)
    pair = pair or daily_pair(rows)
    return D.common_keys(rows, [pair]).select(*LEDGER_KEY)


def field_changes(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """Changed cells of the daily comparison: key, field, old and new value, attribution."""
    _, _, cl = _daily(spark, data_dir, pair)
    return cl.changed.select(*LEDGER_KEY, "field", "old_value", "new_value", "updater", "update_time")


def cell_changed(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """Per compared column: common keys compared and keys whose values differ."""
    rows, pair, cl = _daily(spark, data_dir, pair)
    return D.column_change_counts(cl, rows, [pair])


def change_summary(spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """Added rows, removed rows and changed cells: exactly three rows."""
    rows = _snapshots(spark, data_dir)
    pair = pair or daily_pair(rows)
    counts = D.change_counts(rows, [pair])
    return counts.select(F.inline(F.array(
        F.struct(F.lit("added").alias("section"), F.col("added").alias("count")),
        F.struct(F.lit("removed").alias("section"), F.col("removed").alias("count")),
        F.struct(F.lit("changed").alias("section"), F.col("changed_cells").alias("count")))))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys repeated within a snapshot, per snapshot."""
    return D.duplicate_keys(_snapshots(spark, data_dir))


def normalize_cells(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """The newest snapshot's tag_id, verify_status and datasource_num as a
    spreadsheet round trip would leave them (tag_id as stored)."""
    rows = _snapshots(spark, data_dir)
    snapshot = snapshot or S.latest(S.catalog(rows)).first()[0]
    return (rows.where(F.col("snapshot_name") == snapshot)
            .select("tag_id", normalize_cell("verify_status").alias("verify_status"),
                    normalize_cell("datasource_num").alias("datasource_num")))


# ------------------------------------------------------------------ daily job

def section_frame(cl: D.Changelog) -> DataFrame:
    """All three sections in one table: section, key, field, old_value,
    new_value, updater, update_time, and ``record`` (the whole added or
    removed row; NULL for changed cells)."""
    keys = list(cl.keys)
    skip = set(keys) | {"new_snapshot", "old_snapshot"}
    record_cols = [c for c in cl.added.columns if c not in skip]
    record = F.struct(*[F.col(f"`{c}`") for c in record_cols])
    none = F.lit(None).cast("string")

    def whole(df: DataFrame, section: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), *keys, none.alias("field"), none.alias("old_value"),
                         none.alias("new_value"), none.alias("updater"), none.alias("update_time"),
                         record.alias("record"))

    added, removed = whole(cl.added, "added"), whole(cl.removed, "removed")
    changed = cl.changed.select(F.lit("changed").alias("section"), *keys, "field", "old_value", "new_value",
                                "updater", "update_time",
                                F.lit(None).cast(added.schema["record"].dataType).alias("record"))
    return added.unionByName(removed).unionByName(changed)


def write_sections(cl: D.Changelog, root: str, new_snapshot: str) -> DataFrame:
    """Write the three sections and a summary under the new snapshot's name.

    The sections are written by one job (``section=added|removed|changed``),
    so the comparison runs once; rewriting for the same snapshot replaces the
    earlier output. An empty section still gets a folder with its schema, and
    the summary carries a notice for it. Returns the summary (section, rows,
    notice).
    """
    from pyspark.sql import Observation

    spark = cl.added.sparkSession
    base = f"{root}/{new_snapshot}"
    frame = section_frame(cl)
    obs = Observation()
    observed = frame.observe(obs, *[F.count_if(F.col("section") == s).alias(s) for s in SECTIONS])
    with unsorted_parts(spark):
        observed.write.mode("overwrite").partitionBy("section").parquet(f"{base}/sections")
    counts = [(s, int(obs.get[s])) for s in SECTIONS]
    empty = spark.createDataFrame([], frame.drop("section").schema)
    for section, rows in counts:
        if rows == 0:
            empty.write.mode("overwrite").parquet(f"{base}/sections/section={section}")
    summary = spark.createDataFrame(counts, "section string, rows bigint").select(
        "section", "rows", F.when(F.col("rows") == 0, F.lit("no changes")).alias("notice"))
    summary.coalesce(1).write.mode("overwrite").parquet(f"{base}/summary")
    return spark.read.parquet(f"{base}/summary")


def read_sections(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The written sections of one changelog as one table."""
    df = spark.read.schema(schema).parquet(f"{folder}/sections")
    return df


def run_daily_changelog(spark: SparkSession, data_dir: str, out_root: str | None = None):
    """Choose the pair, compare, warn on repeated new keys and write the
    sections. Returns (pair, changelog, summary, output folder, table schema)."""
    rows = _snapshots(spark, data_dir)
    pair = daily_pair(rows)
    new_rows = rows.where(F.col("snapshot_name") == pair[0])
    repeated = D.duplicate_keys(new_rows).count()
    if repeated:
        log.warning("new snapshot %s repeats %d record keys; their values are compared as sets",
                    pair[0], repeated)
    cl = D.compare(rows, [pair])
    out_root = out_root or f"{new_run_dir(spark, 'changelog')}/changelog"
    summary = write_sections(cl, out_root, pair[0])
    return pair, cl, summary, f"{out_root}/{pair[0]}", section_frame(cl).schema


def daily_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily changelog (added, removed and changed rows) as written."""
    _, cl, _, folder, schema = run_daily_changelog(spark, data_dir)
    written = read_sections(spark, folder, schema)
    rows = written.select("section", *cl.keys, "field", "old_value", "new_value", "updater", "update_time")
    return D.ordered_changelog(rows, cl.columns, cl.keys)


def write_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily changelog's sections and return the summary."""
    return run_daily_changelog(spark, data_dir)[2]


def change_activity_by_updater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed cells and records per updater and day in the daily comparison."""
    _, _, cl = _daily(spark, data_dir)
    ch = cl.changed.withColumn("day", F.substring("update_time", 1, 10))
    return ch.groupBy("updater", "day").agg(
        F.count(F.lit(1)).alias("changed_cells"),
        F.count_distinct(F.struct(*LEDGER_KEY)).alias("records"))


def field_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by changed cells in the daily comparison (ties share a rank)."""
    _, _, cl = _daily(spark, data_dir)
    pos = spark.createDataFrame(list(enumerate(cl.columns)), "pos int, field string")
    counts = cl.changed.groupBy("field").agg(F.count(F.lit(1)).alias("changed_cells"))
    # At most one row per ledger column: a single ordered window is enough.
    w = Window.orderBy(F.desc("changed_cells"))
    return (counts.join(F.broadcast(pos), "field")
            .withColumn("rank", F.rank().over(w).cast("int"))
            .orderBy("rank", "pos").select("field", "changed_cells", "rank"))


def audit_trail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the daily comparison by whether their change was logged:
    one row per changed record, with its number of changed content fields."""
    return D.audit_trail(_daily(spark, data_dir)[2])


def compare_published(spark: SparkSession, store: str, new: str, old: str) -> tuple[D.Changelog, list[int]]:
    """Compare two published snapshots over the columns and sites that both have.

    A site that could not be published does not look deleted: the sites that
    only one snapshot has are returned beside the changelog.
    """
    published = {r.snapshot_id: set(r.site_ids) for r in read_manifest(spark, store).where(F.col("snapshot_id").isin(new, old)).collect()}
    both = sorted(published[new] & published[old])
    after, before = (read_snapshot(spark, store, i).where(F.col("site_id").isin(both)).drop("site_id") for i in (new, old))
    return D.compare_frames(before, after, old_name=old, new_name=new), sorted(published[new] ^ published[old])


def published_changes(spark: SparkSession, store: str, sites: DataFrame,
                      pair: tuple[str, str] | None = None) -> DataFrame:
    """What changed between two published snapshots of a store.

    ``pair`` names (new, old) snapshot ids; by default the newest one is
    compared with the one published before it. Sites that only one of them has
    get one row of section 'not_compared' with their id and name as ``field``.
    """
    ids = pair or [r.snapshot_id for r in read_manifest(spark, store).orderBy(F.desc("snapshot_ts")).limit(2).collect()]
    if len(ids) < 2:
        raise ValueError("fewer than two published snapshots: nothing to compare")
    changes, one = compare_published(spark, store, *ids)
    left_out = sites.where(F.col("site_id").isin(one)).select("site_id", "site_name").distinct().select(
        F.lit("not_compared").alias("section"), record_source(F.col("site_id"), F.col("site_name")).alias("field"))
    return D.changelog_rows(changes).unionByName(left_out, allowMissingColumns=True)


def published_baseline(spark: SparkSession, store: str, snapshot: str) -> str | None:
    """The snapshot that a published one is compared with: of those before it,
    the nearest to 08:40 on the previous day."""
    published = read_manifest(spark, store).select(F.col("snapshot_id").alias("snapshot_name"), F.col("snapshot_ts").alias("snapshot_time"))
    found = S.baselines(published).where(F.col("new_snapshot") == snapshot).first()
    return found.old_snapshot if found else None


# ------------------------------------------------------------------ history

def changelog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed and changed counts between each pair of consecutive
    valid snapshots, computed in one pass over all snapshots."""
    rows = _snapshots(spark, data_dir)
    pairs = S.consecutive_pairs(S.catalog(rows)).select("new_snapshot", "old_snapshot")
    return D.change_counts(rows, pairs).select(
        "new_snapshot", "old_snapshot", "added", "removed", "changed_cells")


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record key's runs of unchanged content across the valid snapshots."""
    from siteledger.operators.history import record_versions as versions

    return versions(_snapshots(spark, data_dir))


def valid_rows(snapshots: DataFrame) -> DataFrame:
    """The rows of all snapshots whose name has a valid time."""
    return snapshots.join(F.broadcast(S.valid(S.catalog(snapshots)).select("snapshot_name")), "snapshot_name", "left_semi")


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of ledger columns that identifies the records of all valid snapshots."""
    rows = valid_rows(_snapshots(spark, data_dir))
    return smallest_keys(rows, "snapshot_name", [c for c in rows.columns if c not in SNAPSHOT_COLUMNS])


def fields_changed_together(spark: SparkSession, data_dir: str, least: float = 0.01) -> DataFrame:
    """Sets of fields that change together between consecutive valid snapshots."""
    rows = _snapshots(spark, data_dir)
    changes = D.compare(rows, S.consecutive_pairs(S.catalog(rows))).changed
    return field_sets(changes.groupBy(*D.PAIR, *LEDGER_KEY).agg(F.collect_set("field").alias("fields")), "fields", least)


def archive_snapshots(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enter all snapshots, by name, in an archive that stores equal rows once, and report what each brought."""
    rows = _snapshots(spark, data_dir)
    root = root or new_run_dir(spark, "archive")
    names = sorted(r.snapshot_name for r in S.catalog(rows).collect())  # one row for each snapshot
    for name in names:
        archive.enter(rows.where(F.col("snapshot_name") == name).drop("snapshot_name"), root, name)
    return archive.report(spark, root, names)
