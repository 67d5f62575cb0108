"""Record-level comparison of ledger snapshots.

Rows are identified by a record key (NULL parts read as a sentinel). For a
pair of snapshots (old, new) the changelog has three sections:

* added: every new row whose key no old row has (repeats kept);
* removed: every old row whose key no new row has;
* changed: for each key in both, one row per compared column whose values
  differ, with the new side's updater and update time.

A key repeated on one side compares, per column, its distinct values (sorted,
NULL first, shown as a JSON array when there are several), so duplicates are
never paired many-to-many.

The engine compares any number of pairs at once: every snapshot's rows are
grouped once by (snapshot, key), and the groups are matched through the
small pair list. Consecutive-pair histories and one changelog per published
snapshot thus cost one pass, not one pass per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.keys import LEDGER_KEY, SNAPSHOT_COLUMNS, UNKNOWN, collapsed, content_digest, fill_keys
from siteledger.functions.text import quote

NAME = "snapshot_name"
PAIR = ("new_snapshot", "old_snapshot")
ATTRIBUTION = ("updater", "update_time")
#: Places in the bitmap of keys that may have changed (8 MB at most). More keys than that only let more unchanged rows through.
PLACES = 1 << 26


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compared_columns(old_columns: Sequence[str], new_columns: Sequence[str],
                     keys: Sequence[str] = LEDGER_KEY,
                     skip: Sequence[str] = SNAPSHOT_COLUMNS) -> list[str]:
    """Columns both sides have, in the new side's order, minus keys and ``skip``.

    A column present on one side only is not compared, so adding or dropping
    a column is not a change.
    """
    old = set(old_columns)
    return [c for c in new_columns if c in old and c not in keys and c not in skip]


@dataclass
class Changelog:
    """The three sections of a comparison (each with the pair columns)."""

    added: DataFrame
    removed: DataFrame
    changed: DataFrame
    keys: tuple[str, ...]
    columns: tuple[str, ...]


def _pairs_frame(spark, pairs) -> DataFrame:
    if isinstance(pairs, DataFrame):
        return pairs.select(*PAIR)
    return spark.createDataFrame([tuple(p) for p in pairs], "new_snapshot string, old_snapshot string")


def _grouped(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per (snapshot, key): its row count, collapsed column values and
    the greatest (update_time, updater) pair.

    Most keys occur once per snapshot and pass through as they are; only the
    rows of repeated keys are grouped. Keys are first counted (a small
    aggregation that combines map-side), and the repeated ones, usually few,
    select the rows to group, so unique rows are never shuffled for grouping.
    """
    on = [NAME, *keys]
    time, updater = (f"CAST({c} AS STRING)" if c in rows.columns else "''" for c in ("update_time", "updater"))
    attr_struct = (f"struct({time} AS t, {updater} AS u)" if any(c in rows.columns for c in ATTRIBUTION)
                   else "CAST(NULL AS struct<t:string,u:string>)")
    repeated = rows.groupBy(*on).count().where(F.col("count") > 1).drop("count")
    single = rows.join(repeated, on, "left_anti").selectExpr(
        *[quote(c) for c in on], "CAST(1 AS BIGINT) AS _rows",
        *[f"CAST({quote(c)} AS STRING) AS {quote(c)}" for c in columns], f"{attr_struct} AS _attr")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [collapsed(c).alias(c) for c in columns]
    aggs.append(F.max(F.expr(attr_struct)).alias("_attr"))
    multi = rows.join(repeated, on, "left_semi").groupBy(*on).agg(*aggs)
    return single.unionByName(multi)


def _sides(p: DataFrame) -> DataFrame:
    """For each pair, its two snapshots, and whether each is the new one."""
    return p.select(*PAIR, F.inline(F.array(*(F.struct(F.col(name).alias(NAME), F.lit(i == 0).alias("_new")) for i, name in enumerate(PAIR)))))


def _place(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*(F.col(quote(k)) for k in keys)), F.lit(PLACES))


def differing_keys(rows: DataFrame, pairs: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Mark the keys whose rows differ between the snapshots of a pair, in a bitmap.

    Only digests of the rows are shuffled. Some other keys share a place in the
    bitmap with these.
    """
    digests = rows.select(NAME, _place(keys).alias("_place"), content_digest([*keys, *columns]).alias("_digest"))
    found = (digests.join(F.broadcast(_sides(pairs)), NAME).groupBy(*PAIR, "_place", "_digest")
             .agg(F.bool_and("_new").alias("all"), F.bool_or("_new").alias("any")).where("all = any"))  # on one side only
    return (found.groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))


def with_marked_keys(rows: DataFrame, keys: Sequence[str], marked: DataFrame) -> DataFrame:
    """The rows whose key has its place in the bitmap marked; the others never leave the task that reads them."""
    byte = "CAST(conv(hex(substring(_bits, CAST(bitmap_bit_position(_place) DIV 8 + 1 AS INT), 1)), 16, 10) AS INT)"
    placed = rows.withColumn("_place", _place(keys))
    is_marked = (F.bitmap_bucket_number("_place") == F.col("_bucket")) & F.expr(f"getbit({byte}, CAST(bitmap_bit_position(_place) % 8 AS INT)) = 1")
    # Later anti joins would be pushed below an inner join, and so see all rows; they stay above a semi join.
    return placed.join(F.broadcast(marked), is_marked, "left_semi").drop("_place")


def _both_sides(rows: DataFrame, p: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per pair and key, with what the new (``n``) and the old snapshot (``o``) have for it, or NULL.

    The groups of all snapshots are computed once and dealt to the sides of
    their pairs, where a key has one group at most on each side.
    """
    dealt = _grouped(rows, keys, columns).join(F.broadcast(_sides(p)), NAME)
    held = F.struct("_rows", "_attr", *(F.col(quote(c)) for c in columns))
    return dealt.groupBy(*PAIR, *keys).agg(F.first(F.when(F.col("_new"), held), ignorenulls=True).alias("n"),
                                           F.first(F.when(~F.col("_new"), held), ignorenulls=True).alias("o"))


def compare(snapshots: DataFrame, pairs, keys: Sequence[str] = LEDGER_KEY,
            columns: Sequence[str] | None = None, sentinel: str = UNKNOWN,
            name_col: str = NAME) -> Changelog:
    """Compare snapshots pairwise.

    ``snapshots`` holds the rows of all snapshots with a name column;
    ``pairs`` is a list of (new, old) names or a DataFrame with columns
    new_snapshot, old_snapshot. The pair list is one row per snapshot at
    most, so it is broadcast.
    """
    keys = tuple(keys)
    rows = snapshots if name_col == NAME else snapshots.withColumnRenamed(name_col, NAME)
    if columns is None:
        columns = compared_columns(rows.columns, rows.columns, keys)
    columns = tuple(columns)
    if not isinstance(pairs, DataFrame):
        # Literal names reach the scan: a snapshot store partitioned by name
        # reads only the snapshots being compared.
        names = sorted({n for pair in pairs for n in pair})
        rows = rows.where(F.col(NAME).isin(names))
    rows = fill_keys(rows, keys, sentinel)
    p = F.broadcast(_pairs_frame(rows.sparkSession, pairs))
    if isinstance(pairs, DataFrame):
        wanted = p.select(F.explode(F.array(*PAIR)).alias(NAME)).distinct()
        rows = rows.join(F.broadcast(wanted), NAME, "left_semi")
    rows = with_marked_keys(rows, keys, differing_keys(rows, p, keys, columns))
    on = list(PAIR) + list(keys)

    both = _both_sides(rows, p, keys, columns).where("n IS NOT NULL AND o IS NOT NULL")
    cells = ", ".join(f"struct({_lit(c)} AS field, o.{quote(c)} AS old_value, n.{quote(c)} AS new_value)" for c in columns)
    changed = (both.select(*on, F.col("n._attr").alias("_attr"), F.expr(
        f"filter(array({cells}), x -> NOT (x.old_value <=> x.new_value))").alias("cells"))
        .select(*on, F.inline("cells"), F.col("_attr.u").alias("updater"),
                F.col("_attr.t").alias("update_time")))

    new_rows = rows.join(p, rows[NAME] == p["new_snapshot"]).drop(NAME)
    old_rows = rows.join(p, rows[NAME] == p["old_snapshot"]).drop(NAME)
    added = new_rows.join(old_rows.select(*on), on, "left_anti")
    removed = old_rows.join(new_rows.select(*on), on, "left_anti")
    return Changelog(added, removed, changed, keys, columns)


def compare_frames(old: DataFrame, new: DataFrame, keys: Sequence[str] = LEDGER_KEY,
                   sentinel: str = UNKNOWN, old_name: str = "old", new_name: str = "new") -> Changelog:
    """Compare two snapshots stored separately, whose schemas may differ.

    Only the columns both have are compared (in the new side's order); a
    column added or dropped between them is not a change. Added and removed
    rows keep the columns both sides share.
    """
    shared = [c for c in new.columns if c in set(old.columns)]
    missing = [k for k in keys if k not in shared]
    if missing:
        raise ValueError(f"key columns missing: {missing}")
    both = (old.select(*shared).withColumn(NAME, F.lit(old_name))
            .unionByName(new.select(*shared).withColumn(NAME, F.lit(new_name))))
    return compare(both, [(new_name, old_name)], keys,
                   compared_columns(old.columns, new.columns, keys), sentinel)


def ordered_changelog(rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Changelog rows in report order: added, removed, changed; by key; and
    changed cells in column order within a record."""
    section = F.array_position(F.array(*[F.lit(s) for s in ("added", "removed", "changed")]),
                               F.col("section"))
    position = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("field"))
    return rows.orderBy(section, *keys, position)


def change_counts(snapshots: DataFrame, pairs, keys: Sequence[str] = LEDGER_KEY,
                  columns: Sequence[str] | None = None, sentinel: str = UNKNOWN) -> DataFrame:
    """Per pair: added rows, removed rows and changed cells, without building
    any row-level output."""
    keys = tuple(keys)
    rows = snapshots
    if columns is None:
        columns = compared_columns(rows.columns, rows.columns, keys)
    if not isinstance(pairs, DataFrame):
        rows = rows.where(F.col(NAME).isin(sorted({n for pair in pairs for n in pair})))
    rows = fill_keys(rows, keys, sentinel)
    p = F.broadcast(_pairs_frame(rows.sparkSession, pairs))
    rows = with_marked_keys(rows, keys, differing_keys(rows, p, keys, columns))
    j = _both_sides(rows, p, keys, columns)
    diff_cells = F.expr(" + ".join(f"CAST(NOT (o.{quote(c)} <=> n.{quote(c)}) AS BIGINT)" for c in columns))
    counts = j.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("o").isNull(), F.col("n._rows")).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("n").isNull(), F.col("o._rows")).otherwise(0)).alias("removed"),
        F.sum(F.when(F.col("n").isNotNull() & F.col("o").isNotNull(), diff_cells).otherwise(0)).alias("changed_cells"))
    return (p.join(counts, list(PAIR), "left")
            .select(*PAIR, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("added", "removed", "changed_cells")]))


def column_change_counts(cl: Changelog, snapshots: DataFrame, pairs) -> DataFrame:
    """Per compared column: keys compared and keys whose values differ."""
    changed = cl.changed.groupBy("field").agg(F.count(F.lit(1)).alias("changed"))
    common = common_key_count(cl, snapshots, pairs)
    cols = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"))
                     for i, c in enumerate(cl.columns)])
    grid = common.select(F.inline(cols), "compared")
    return (grid.join(changed, grid["column_name"] == changed["field"], "left")
            .orderBy("pos")
            .select("column_name", F.col("compared").cast("bigint"),
                    F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed")))


def common_keys(snapshots: DataFrame, pairs, keys: Sequence[str] = LEDGER_KEY,
                sentinel: str = UNKNOWN) -> DataFrame:
    """Distinct keys present in both snapshots of each pair."""
    keys = list(keys)
    rows = fill_keys(snapshots, keys, sentinel)
    p = F.broadcast(_pairs_frame(rows.sparkSession, pairs))
    k = rows.select(NAME, *keys).distinct()
    n = k.join(p, k[NAME] == p["new_snapshot"]).select(*PAIR, *keys)
    o = k.join(p, k[NAME] == p["old_snapshot"]).select(*PAIR, *keys)
    return n.join(o, list(PAIR) + keys, "left_semi")


def common_key_count(cl: Changelog, snapshots: DataFrame, pairs) -> DataFrame:
    return (common_keys(snapshots, pairs, cl.keys).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("compared")))


def changelog_rows(cl: Changelog, with_pair: bool = False) -> DataFrame:
    """The three sections as one table: section, key, field, old_value,
    new_value, updater, update_time (field and values NULL for added and
    removed rows)."""
    keys = list(cl.keys)
    lead = list(PAIR) if with_pair else []
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, section: str) -> DataFrame:
        return df.select(*lead, F.lit(section).alias("section"), *keys, none.alias("field"),
                         none.alias("old_value"), none.alias("new_value"), none.alias("updater"),
                         none.alias("update_time"))

    changed = cl.changed.select(*lead, F.lit("changed").alias("section"), *keys, "field",
                                "old_value", "new_value", "updater", "update_time")
    return rows(cl.added, "added").unionByName(rows(cl.removed, "removed")).unionByName(changed)


def audit_trail(cl: Changelog) -> DataFrame:
    """Per changed record, whether its audit fields record the change.

    ``kind`` is 'unlogged' if content changed but neither updater nor update
    time did, 'touched' if only those changed, and 'logged' if both did.
    ``content_fields`` counts the changed fields apart from those two.
    """
    audit = F.col("field").isin(*ATTRIBUTION)
    counts = cl.changed.groupBy(*cl.keys).agg(F.count_if(~audit).alias("content_fields"), F.count_if(audit).alias("_audit"))
    kind = (F.when(F.col("_audit") == 0, "unlogged").when(F.col("content_fields") == 0, "touched").otherwise("logged"))
    return counts.select(*cl.keys, kind.alias("kind"), "content_fields")


def duplicate_keys(snapshots: DataFrame, keys: Sequence[str] = LEDGER_KEY,
                   sentinel: str = UNKNOWN) -> DataFrame:
    """Keys occurring in more than one row of a snapshot, with the row count
    and the number of distinct whole rows among them (NULL equals NULL)."""
    keys = list(keys)
    named = [F.coalesce(F.col(k).cast("string"), F.lit(sentinel)).alias(k) for k in keys]
    repeated = snapshots.select(NAME, *named).groupBy(NAME, *keys).count().where("count > 1").drop("count")
    rows = snapshots.select(NAME, *named, content_digest(snapshots.columns).alias("_row"))
    # Whole rows are read, and compared, only for keys that repeat.
    return (rows.join(repeated, [NAME, *keys], "left_semi").groupBy(NAME, *keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("distinct_rows")))


def merge_changelog(target: DataFrame, cl: Changelog) -> DataFrame:
    """Apply a changelog to a stored copy of the old snapshot (an upsert).

    Target rows whose key was removed are deleted; each changed cell is set
    to its new value; added rows whose key the target lacks are inserted.
    ``target`` must have filled keys and the compared columns. Applying the
    same changelog to the result again changes nothing.
    """
    keys = list(cl.keys)
    cols = target.columns
    removed_keys = cl.removed.select(*keys).distinct()
    updates = (cl.changed.groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct("field", "new_value"))).alias("_set")))
    kept = target.join(removed_keys, keys, "left_anti")
    upd = kept.join(updates, keys, "left")
    updated = upd.select(*[
        F.when(F.col("_set").isNotNull() & F.map_contains_key("_set", F.lit(c)),
               F.col("_set")[c]).otherwise(F.col(f"`{c}`")).alias(c)
        if c not in keys else F.col(c) for c in cols])
    inserts = (cl.added.select(*cols)
               .join(target.select(*keys).distinct(), keys, "left_anti").select(*cols))
    return updated.unionByName(inserts)
