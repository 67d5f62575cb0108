"""Follow rule edits as they arrive, and show when one person edited many in one go.

A burst is a run of one updater's edits with short pauses. Edits can arrive in
any order and however late, and may start, extend or join bursts. So every batch
works out all bursts of the updaters that it has new edits of, from the stored
edits, and its result replaces what was reported for them before:

    <root>/edits/batch=<n>/     distinct edits that the batch brought
    <root>/bursts/batch=<n>/    all bursts of its updaters, as known then

A batch that is run again after a failure overwrites its own folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.session import new_run_dir
from siteledger.sources.tables import table_path

#: A longer pause than this, or one just as long, ends a burst.
PAUSE_HOURS = 8
EDIT = ("site_id", "id", "updater", "update_time")


def bursts(edits: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """All bursts in a table of distinct edits.

    Edits within one period of the pause's length always belong together. They
    are combined first, so that only one row for each updater and period has to be put in order.
    """
    length = pause_hours * 3_600_000_000
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("update_time").cast("timestamp_ntz"))
    placed = edits.withColumn("period", F.floor(since / length)).withColumn("at", since)
    periods = placed.groupBy("updater", "period").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("updater").orderBy("period")
    starts = F.coalesce((F.col("first") - F.lag("last").over(order) >= length).cast("int"), F.lit(1))
    numbered = (periods.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(order))
                .select(F.col("updater").alias("who"), F.col("period").alias("when"), "burst"))
    return (placed.join(numbered, F.col("updater").eqNullSafe(F.col("who")) & (F.col("period") == F.col("when"))).groupBy("updater", "burst")
            .agg(F.min("update_time").alias("first_edit"), F.max("update_time").alias("last_edit"), F.count("*").alias("edits"),
                 F.count_distinct("site_id", "id").alias("rules"), F.array_sort(F.collect_set("site_id")).alias("sites")).drop("burst"))


def follow_edits(rules: DataFrame, root: str, checkpoint: str) -> None:
    """Take in all edits that a stream of rules has by now, and update the bursts."""
    def batch(frame: DataFrame, number: int) -> None:
        spark = frame.sparkSession
        frame.where("update_time is not null").select(*EDIT).distinct().write.mode("overwrite").parquet(f"{root}/edits/batch={number}")
        every = spark.read.parquet(f"{root}/edits").where(F.col("batch") <= number)
        new = every.where(F.col("batch") == number).select(F.col("updater").alias("who")).distinct()
        known = every.select(*EDIT).distinct().join(new, F.col("updater").eqNullSafe(F.col("who")), "left_semi")
        bursts(known).write.mode("overwrite").parquet(f"{root}/bursts/batch={number}")

    query = rules.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The bursts as they are now: for each updater, those of the last batch that had edits of them."""
    every = spark.read.parquet(f"{root}/bursts")
    last = every.groupBy(F.col("updater").alias("who")).agg(F.max("batch").alias("last"))
    return every.join(last, F.col("updater").eqNullSafe(F.col("who")) & (F.col("batch") == F.col("last"))).drop("batch", "who", "last")


def edit_bursts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bursts of rule edits. With a ``root``, a later call takes in only what was added since."""
    root = root or new_run_dir(spark, "edit_bursts")
    schema = spark.read.parquet(table_path(data_dir, "calc_rules")).schema
    # As a pattern, the path fits a single file as well as a folder of part files.
    rules = spark.readStream.schema(schema).parquet(f"{data_dir}/{{calc_rules.parquet}}")
    follow_edits(rules, root, f"{root}/checkpoint")
    return latest_bursts(spark, root)
