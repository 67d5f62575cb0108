"""Version history of ledger records across snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.keys import LEDGER_KEY, SNAPSHOT_COLUMNS, UNKNOWN
from siteledger.operators import snapshots as S

NAME = "snapshot_name"


def record_versions(snapshots: DataFrame, keys: Sequence[str] = LEDGER_KEY,
                    sentinel: str = UNKNOWN) -> DataFrame:
    """One row per record key and maximal run of consecutive valid snapshots
    in which the key is present with the same content.

    A key's content in a snapshot is the set of its distinct rows (all
    columns but the snapshot name and export time), compared exactly. A key
    that vanishes and returns starts a new run. valid_to is the time of the
    next valid snapshot after the run, NULL when the run reaches the newest.

    Snapshot sequence numbers come from the catalog (one row per snapshot,
    broadcast); runs are found per key with ordered windows, so a key's
    history (at most one row per snapshot) is the largest unit of work.
    """
    keys = list(keys)
    content_cols = [c for c in snapshots.columns if c not in SNAPSHOT_COLUMNS]
    order = Window.orderBy("snapshot_time", NAME)
    seq = (S.valid(S.catalog(snapshots))
           .withColumn("idx", F.row_number().over(order))
           .withColumn("next_time", F.lead("snapshot_time").over(order)))
    kcols = [f"k_{k}" for k in keys]
    filled = snapshots.select(
        NAME, *[F.coalesce(F.col(k).cast("string"), F.lit(sentinel)).alias(f"k_{k}") for k in keys],
        F.struct(*[F.col(f"`{c}`") for c in content_cols]).alias("_row"))
    # Most keys occur once per snapshot: their content is their one row. Only
    # the rows of repeated keys are grouped into sorted sets.
    repeated = filled.groupBy(NAME, *kcols).count().where(F.col("count") > 1).drop("count")
    single = (filled.join(repeated, [NAME, *kcols], "left_anti")
              .select(NAME, *kcols, F.array("_row").alias("content")))
    multi = (filled.join(repeated, [NAME, *kcols], "left_semi").groupBy(NAME, *kcols)
             .agg(F.array_sort(F.collect_set("_row")).alias("content")))
    # One row per snapshot: small metadata, broadcast.
    per_snap = (single.unionByName(multi)
                .join(F.broadcast(seq.select(NAME, "idx", "snapshot_time", "next_time")), NAME))
    by_key = Window.partitionBy(*[f"k_{k}" for k in keys]).orderBy("idx")
    marked = (per_snap
              .withColumn("_prev_idx", F.lag("idx").over(by_key))
              .withColumn("_prev_content", F.lag("content").over(by_key))
              .withColumn("_new_run", F.col("_prev_idx").isNull()
                          | (F.col("_prev_idx") != F.col("idx") - 1)
                          | (F.col("_prev_content") != F.col("content")))
              .withColumn("_run", F.sum(F.col("_new_run").cast("int")).over(
                  by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = marked.groupBy(*[f"k_{k}" for k in keys], "_run").agg(
        F.min("snapshot_time").alias("valid_from"),
        F.max_by("next_time", "idx").alias("valid_to"))
    return runs.select(*[F.col(f"k_{k}").alias(k) for k in keys], "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))
