"""A changelog for every newly published ledger snapshot, as a stream.

Snapshot rows arrive as files in a folder (each publish adds files). The
stream keeps a history of every snapshot seen, with a folder for each
snapshot name, and a small catalog of their names. For each micro-batch it:

1. adds the batch's rows to the history under the batch's id (a retried
   batch rewrites its own folder, so nothing is duplicated, and a snapshot
   whose files arrive over several batches keeps all of them), and its names
   to the catalog;
2. for each valid snapshot T in the batch, finds its baseline among the
   valid snapshots earlier than T in the catalog (nearest to 08:40 on T's
   previous day, ties to the later);
3. compares all those pairs in one pass, reading only their folders, and
   writes each new snapshot's changelog into its own folder, replacing
   earlier output for it.

A snapshot arriving later gets its own changelog; earlier ones are not
revised. Progress is kept in the stream's checkpoint, so a restart repeats
nothing that was committed and loses nothing that was not.

:func:`run_manifest_changelog_stream` follows a snapshot store instead: it
streams the store's manifest, whose row is written only after a snapshot is
complete, and reads the snapshots themselves from the store.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteledger.operators import diff as D
from siteledger.operators import snapshots as S
from siteledger.session import new_run_dir

log = logging.getLogger(__name__)

NAME = "snapshot_name"
#: Pairs the snapshots of a table with their baselines: (new, old) names.
Baselines = Callable[[DataFrame], list[tuple[str, str]]]
OUTPUT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "new_snapshot", "old_snapshot", "section", "base_name", "aggregation_name", "tag_id", "field",
    "old_value", "new_value", "updater", "update_time")])


def nearest_baselines(snapshots: DataFrame) -> list[tuple[str, str]]:
    """Each snapshot with its baseline among all earlier ones, whenever they arrived."""
    pairs = S.baselines(S.catalog(snapshots)).select("new_snapshot", "old_snapshot")
    return [tuple(r) for r in pairs.collect()]  # at most one pair per snapshot


def arrived_baselines(snapshots: DataFrame) -> list[tuple[str, str]]:
    """Each snapshot with its baseline among the earlier ones that had arrived before it."""
    return S.arrival_baselines((r.snapshot_name, r.snapshot_time) for r in S.arrivals(snapshots).collect())  # one row each


def write_changelogs(rows: DataFrame, wanted: list[tuple[str, str]], output: str) -> list[str]:
    """Compare each (new, old) pair of snapshots and write the new one's
    changelog into its own folder of ``output`` (replacing earlier output for
    it). ``rows`` holds the snapshots' rows with a name column."""
    if not wanted:
        return []
    cl = D.compare(rows, wanted)
    changed = Observation()
    out = (D.changelog_rows(cl, with_pair=True).select(*OUTPUT_SCHEMA.fieldNames())
           .observe(changed, F.collect_set("new_snapshot").alias("names")))  # at most the named snapshots
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("new_snapshot").parquet(output))
    # A snapshot without differences wrote nothing; what an earlier batch found in its first part must go.
    none = rows.sparkSession.createDataFrame([], T.StructType(OUTPUT_SCHEMA.fields[1:]))
    for name in {p[0] for p in wanted} - set(changed.get["names"]):
        none.write.mode("overwrite").parquet(f"{output}/new_snapshot={name}")
    return [p[0] for p in wanted]


def process_batch(batch: DataFrame, batch_id: int, history: str, output: str,
                  baselines: Baselines = nearest_baselines) -> list[str]:
    """Handle one micro-batch of snapshot rows; returns the snapshots it wrote
    changelogs for. ``baselines`` pairs the snapshots seen so far."""
    rows = f"{history}/rows"
    batch.write.mode("overwrite").partitionBy(NAME).parquet(f"{rows}/batch_id={batch_id}")
    known = _add_to_catalog(batch, batch_id, f"{history}/catalog")
    names = {r[0] for r in known.where(F.col("batch_id") == batch_id).select(NAME).collect()}  # one row per snapshot
    wanted = [p for p in baselines(known) if p[0] in names]
    # With its type given, a name of digits stays text.
    seen = batch.sparkSession.read.schema(batch.schema).parquet(rows).drop("batch_id")
    return write_changelogs(seen.where(F.col(NAME).isin(sorted({n for p in wanted for n in p}))), wanted, output)


def _add_to_catalog(batch: DataFrame, batch_id: int, catalog: str) -> DataFrame:
    """Record the snapshots of a batch, and return those of all batches: one row for each snapshot and batch."""
    times = [F.max(c).alias(c) for c in batch.columns if c == "exported_at"]
    found = batch.groupBy(NAME).agg(*times) if times else batch.select(NAME).distinct()
    found.coalesce(1).write.mode("overwrite").parquet(f"{catalog}/batch_id={batch_id}")
    schema = T.StructType([*found.schema.fields, T.StructField("batch_id", T.LongType())])
    return batch.sparkSession.read.schema(schema).parquet(catalog)


def run_changelog_stream(spark: SparkSession, source_dir: str, history: str, output: str,
                         checkpoint: str, file_pattern: str | None = None,
                         schema: T.StructType | None = None,
                         baselines: Baselines = nearest_baselines) -> None:
    """Process every snapshot file present in ``source_dir`` and stop.

    ``file_pattern`` restricts the files read (a glob on file names). The
    checkpoint records which files were processed, so running again later
    handles only new snapshots.
    """
    reader = spark.readStream
    if schema is None:
        probe = spark.read
        if file_pattern:
            probe = probe.option("pathGlobFilter", file_pattern)
        schema = probe.parquet(source_dir).schema
    reader = reader.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = process_batch(batch, batch_id, history, output, baselines)
        log.info("changelog batch %s: %s", batch_id, done)

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_manifest_changelog_stream(spark: SparkSession, store: str, output: str, checkpoint: str) -> None:
    """Write a changelog for every snapshot newly published to a snapshot
    store (see :func:`siteledger.sinks.tables.publish_snapshot`) and stop.

    The stream reads the store's manifest, so only complete snapshots are
    seen; each new snapshot is compared with its baseline among all
    published snapshots earlier than it. Only the snapshots being compared
    are read from the store, and only columns that both have are compared.
    """
    from siteledger.sinks.tables import MANIFEST, MANIFEST_SCHEMA, read_manifest, read_snapshot

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_ids = [r[0] for r in batch.select("snapshot_id").distinct().collect()]  # one row each
        if not new_ids:
            return
        catalog = read_manifest(spark, store).select(
            F.col("snapshot_id").alias(NAME), F.col("snapshot_ts").alias("snapshot_time"))
        pairs = (S.baselines(catalog).where(F.col("new_snapshot").isin(new_ids))
                 .select("new_snapshot", "old_snapshot").collect())
        stored = {n: read_snapshot(spark, store, n).withColumn(NAME, F.lit(n)) for p in pairs for n in p}
        # Pairs that share the same columns, mostly all of them, are compared in one pass.
        alike: dict[tuple[str, ...], list[Row]] = {}
        for pair in pairs:
            new, old = (stored[n].columns for n in pair)
            alike.setdefault(tuple(c for c in new if c in old), []).append(pair)
        for columns, group in alike.items():
            parts = [stored[n].select(*columns) for n in sorted({n for p in group for n in p})]
            done = write_changelogs(reduce(DataFrame.unionByName, parts), [tuple(p) for p in group], output)
            log.info("changelog batch %s: %s", batch_id, done)

    query = (spark.readStream.schema(MANIFEST_SCHEMA).parquet(f"{store}/{MANIFEST}")
             .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Every changelog written by the stream so far."""
    from siteledger.sinks.tables import path_exists

    if not path_exists(spark, output):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output).select(*OUTPUT_SCHEMA.fieldNames())


def _stream_table(spark: SparkSession, data_dir: str, root: str, baselines: Baselines) -> DataFrame:
    # A file stream takes a single file only by a pattern; this one fits a file and a folder of part files.
    table = f"{data_dir}/{{ledger_snapshots.parquet}}"
    run_changelog_stream(spark, table, f"{root}/history", f"{root}/output", f"{root}/checkpoint", baselines=baselines)
    return read_output(spark, f"{root}/output")


def changelog_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the snapshot changelog stream over ``<data_dir>/ledger_snapshots.parquet``
    and return every changelog written."""
    return _stream_table(spark, data_dir, root or new_run_dir(spark, "changelog_stream"), nearest_baselines)


def changelog_stream_late(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The same stream for snapshots that may arrive after newer ones: each is
    compared once, with what had arrived before it, and revises no earlier changelog."""
    return _stream_table(spark, data_dir, root or new_run_dir(spark, "changelog_stream_late"), arrived_baselines)
