"""The snapshot catalog: valid names, the newest snapshot and baselines.

A snapshot's time is the time in its name, not its file time. The catalog
holds one row per snapshot, so it is small metadata even when every snapshot
holds billions of rows; it is built with one aggregation over the name
column (the Parquet scan reads only that column).
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.snapshots import (
    BASELINE_HOUR,
    BASELINE_MINUTE,
    LEDGER_PREFIX,
    baseline_target,
    format_name,
    name_time,
)

NAME = "snapshot_name"


def catalog(snapshots: DataFrame, name_col: str = NAME, prefix: str = LEDGER_PREFIX) -> DataFrame:
    """Distinct snapshot names with their name time (NULL when invalid)."""
    names = snapshots.select(F.col(name_col).alias(NAME)).distinct()
    return names.select(NAME, name_time(F.col(NAME), prefix).alias("snapshot_time"))


def snapshot_times(snapshots: DataFrame, prefix: str = LEDGER_PREFIX) -> DataFrame:
    """Each distinct name, its time and the name formatted back from the time."""
    return catalog(snapshots, prefix=prefix).select(
        NAME, "snapshot_time", format_name(F.col("snapshot_time"), prefix).alias("formatted"))


def valid(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("snapshot_time").isNotNull())


def baseline_targets(cat: DataFrame, hour: int = BASELINE_HOUR, minute: int = BASELINE_MINUTE) -> DataFrame:
    """Every valid snapshot with its baseline target time."""
    return valid(cat).select(NAME, "snapshot_time",
                             baseline_target(F.col("snapshot_time"), hour, minute).alias("target_time"))


def latest(cat: DataFrame) -> DataFrame:
    """The valid snapshot with the greatest time (ties to the greatest name)."""
    return (valid(cat).orderBy(F.desc("snapshot_time"), F.desc(NAME)).limit(1)
            .select(NAME, "snapshot_time"))


def baselines(cat: DataFrame, hour: int = BASELINE_HOUR, minute: int = BASELINE_MINUTE) -> DataFrame:
    """For every valid snapshot, its baseline among the valid snapshots before it.

    The baseline is the snapshot nearest to the target time (``hour:minute``
    on the previous calendar day), in either direction, ties to the later.
    Snapshots with no earlier valid snapshot get none. This is an as-of
    match: targets and snapshots are merged into one time-ordered list and
    each target takes the nearest snapshot at or before it and the nearest
    after it, so no pairs of snapshots are formed. The list has one row per
    snapshot and runs in one ordered window.

    Columns: new_snapshot, new_time, target_time, old_snapshot, old_time.
    """
    v = valid(cat).select(NAME, "snapshot_time")
    targets = v.select(F.col(NAME).alias("new_snapshot"), F.col("snapshot_time").alias("new_time"),
                       baseline_target(F.col("snapshot_time"), hour, minute).alias("t"))
    events = (v.select(F.col("snapshot_time").alias("t"), F.lit(0).alias("kind"),
                       F.col(NAME).alias("snap"), F.col("snapshot_time").alias("snap_time"),
                       F.lit(None).cast("string").alias("new_snapshot"),
                       F.lit(None).cast("timestamp_ntz").alias("new_time"))
              .unionByName(targets.select("t", F.lit(1).alias("kind"),
                                          F.lit(None).cast("string").alias("snap"),
                                          F.lit(None).cast("timestamp_ntz").alias("snap_time"),
                                          "new_snapshot", "new_time")))
    order = Window.orderBy("t", "kind", "snap")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    snap = F.when(F.col("kind") == 0, F.struct("snap_time", "snap"))
    marked = (events
              .withColumn("floor", F.last(snap, ignorenulls=True).over(before))
              .withColumn("ceil", F.first(snap, ignorenulls=True).over(after))
              .where(F.col("kind") == 1))
    floor_t, ceil_t = F.col("floor.snap_time"), F.col("ceil.snap_time")
    # The nearest snapshot after the target must still be earlier than the new one.
    ceil_ok = ceil_t.isNotNull() & (ceil_t < F.col("new_time"))
    floor_gap = F.timestamp_diff("MICROSECOND", floor_t, F.col("t"))
    ceil_gap = F.timestamp_diff("MICROSECOND", F.col("t"), ceil_t)
    take_ceil = ceil_ok & (floor_t.isNull() | (ceil_gap <= floor_gap))
    old = F.when(take_ceil, F.col("ceil")).otherwise(F.col("floor"))
    return (marked.select("new_snapshot", "new_time", F.col("t").alias("target_time"),
                          old.snap.alias("old_snapshot"), old.snap_time.alias("old_time"))
            .where(F.col("old_snapshot").isNotNull()))


def arrivals(snapshots: DataFrame) -> DataFrame:
    """Valid snapshots with their name time and the time they arrived, in order of arrival."""
    seen = snapshots.groupBy(NAME).agg(F.max("exported_at").alias("arrived_at"))
    return (valid(catalog(seen)).join(seen, NAME).select(NAME, "snapshot_time", "arrived_at")
            .orderBy("arrived_at", "snapshot_time", NAME))


def arrival_baselines(arrived: Iterable[tuple[str, dt.datetime]], hour: int = BASELINE_HOUR,
                      minute: int = BASELINE_MINUTE) -> list[tuple[str, str]]:
    """(new, old) names for snapshots taken in order of arrival.

    ``arrived`` has each snapshot's name and name time, one entry per
    snapshot. A baseline must have arrived before the new snapshot and be
    earlier by name; of those it is the nearest to ``hour:minute`` on the previous
    day, ties to the later. Later arrivals never change an earlier choice.
    """
    known: list[tuple[dt.datetime, str]] = []
    pairs = []
    for name, time in arrived:
        earlier = known[:bisect_left(known, (time, ""))]
        target = dt.datetime.combine(time.date() - dt.timedelta(days=1), dt.time(hour, minute))
        at = bisect_left(earlier, (target, ""))
        nearest = earlier[max(at - 1, 0):at + 1]  # the last before the target and the first from it on
        if nearest:
            pairs.append((name, min(nearest, key=lambda s: (abs(s[0] - target), target - s[0]))[1]))
        insort(known, (time, name))
    return pairs


def pick_baseline(cat: DataFrame, hour: int = BASELINE_HOUR, minute: int = BASELINE_MINUTE) -> DataFrame:
    """The newest valid snapshot and its baseline: one row, or none when
    fewer than two valid snapshots exist."""
    newest = latest(cat).select(F.col(NAME).alias("_n"))
    b = baselines(cat, hour, minute)
    return b.join(newest, b["new_snapshot"] == newest["_n"], "left_semi")


def consecutive_pairs(cat: DataFrame) -> DataFrame:
    """Each valid snapshot but the first, with the valid snapshot just before it."""
    w = Window.orderBy("snapshot_time", NAME)
    return (valid(cat)
            .withColumn("old_snapshot", F.lag(NAME).over(w))
            .withColumn("old_time", F.lag("snapshot_time").over(w))
            .where(F.col("old_snapshot").isNotNull())
            .select(F.col(NAME).alias("new_snapshot"), F.col("snapshot_time").alias("new_time"),
                    "old_snapshot", "old_time"))
