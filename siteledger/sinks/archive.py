"""An archive of snapshots that stores equal rows once.

    <root>/contents/first=<snapshot>/             rows that no earlier snapshot has, by digest
    <root>/rows/snapshot=<snapshot>/range=<r>/    digests of a snapshot's rows, with their number
    <root>/ranges/snapshot=<snapshot>/            a digest of each range, written last

Digests are divided into ranges. Two snapshots whose ranges have the same digest
have the same rows there, so a comparison reads the other ranges only. Entering
a snapshot adds folders and changes none, and a snapshot without its last folder is
not in the archive yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.keys import content_digest
from siteledger.sinks.tables import path_exists

#: Ranges of digests in each snapshot.
RANGES = 16


def _folder(root: str, table: str, key: str, snapshot: str) -> str:
    return f"{root}/{table}/{key}={snapshot}"


def enter(rows: DataFrame, root: str, snapshot: str, apart: Sequence[str] = ("exported_at",)) -> bool:
    """Add a snapshot to the archive; False if it is there already.

    Columns in ``apart`` belong to a snapshot's rows and not to their content.
    """
    spark = rows.sparkSession
    if path_exists(spark, _folder(root, "ranges", "snapshot", snapshot)):
        return False
    content = [c for c in rows.columns if c not in apart]
    marked = rows.withColumn("digest", content_digest(content))
    known = spark.read.parquet(f"{root}/contents").select("digest") if path_exists(spark, f"{root}/contents") else None
    new = marked.select("digest", *content)
    if known is not None:
        new = new.join(known, "digest", "left_anti")
    new.dropDuplicates(["digest"]).write.mode("overwrite").parquet(_folder(root, "contents", "first", snapshot))
    held = marked.groupBy("digest", *apart).agg(F.count("*").alias("copies")).withColumn("range", F.pmod(F.xxhash64("digest"), F.lit(RANGES)).cast("int"))
    held.repartition("range").write.mode("overwrite").partitionBy("range").parquet(_folder(root, "rows", "snapshot", snapshot))
    stored = spark.read.parquet(_folder(root, "rows", "snapshot", snapshot)).select("range", "digest").distinct()
    # Two sums of independent hashes stand for the set of digests.
    (stored.groupBy("range").agg(F.count("*").alias("contents"), *(F.bit_xor(F.xxhash64(F.lit(i), "digest")).alias(f"sum{i}") for i in (1, 2)))
     .coalesce(1).write.mode("overwrite").parquet(_folder(root, "ranges", "snapshot", snapshot)))
    return True


def restore(spark: SparkSession, root: str, snapshot: str) -> DataFrame:
    """A snapshot's rows as they were entered, repeats included, from the archive alone."""
    held = spark.read.parquet(_folder(root, "rows", "snapshot", snapshot)).drop("range")
    contents = spark.read.parquet(f"{root}/contents").drop("first")
    return held.join(contents, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("digest", "copies", "copy")


def differences(spark: SparkSession, root: str, new: str, old: str) -> DataFrame:
    """The digests that only one of two snapshots has: ``digest`` and ``gained`` (whether the new one has it)."""
    sums = [{r["range"]: tuple(r) for r in spark.read.parquet(_folder(root, "ranges", "snapshot", s)).collect()} for s in (new, old)]  # a row for each range
    differ = [r for r in range(RANGES) if sums[0].get(r) != sums[1].get(r)]
    one, other = (spark.read.parquet(_folder(root, "rows", "snapshot", s)).where(F.col("range").isin(differ)).select("digest").distinct() for s in (new, old))
    return (one.join(other, "digest", "left_anti").withColumn("gained", F.lit(True))
            .union(other.join(one, "digest", "left_anti").withColumn("gained", F.lit(False))))


def report(spark: SparkSession, root: str, snapshots: Sequence[str]) -> DataFrame:
    """For each snapshot, in the order in which they entered: its rows and distinct contents as restored, the contents
    that it brought, and those gained and lost since the one before it."""
    rows = []
    for before, snapshot in zip([None, *snapshots], snapshots):
        own = spark.read.parquet(_folder(root, "rows", "snapshot", snapshot)).join(spark.read.parquet(f"{root}/contents").select("digest"), "digest")
        counts = own.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count_distinct("digest")).first()
        brought = spark.read.parquet(_folder(root, "contents", "first", snapshot)).count()
        changed = differences(spark, root, snapshot, before).agg(F.count_if("gained"), F.count_if(~F.col("gained"))).first() if before else (None, None)
        rows.append((snapshot, *counts, brought, *changed))
    return spark.createDataFrame(rows, "snapshot_name string, rows long, contents long, new_contents long, gained long, lost long")
