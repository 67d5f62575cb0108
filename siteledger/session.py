"""Session settings and the shared working folder that jobs write into.

Jobs that store tables (staged copies, ledgers, snapshots, changelogs) write
below one shared root. On a cluster that root is the folder named by
``spark.checkpoint.dir``, which every executor can reach; it is read from the
session and never replaced. Only a local-mode session without the setting gets
a fresh private folder, which is how tests run.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the joins and aggregations of this library: AQE
# re-plans joins from runtime sizes (turning small shuffled sides into
# broadcasts) and splits skewed shuffle partitions; the session time zone is
# pinned so that text forms of timestamps do not depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "siteledger",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders made for local sessions that have no checkpoint setting.
_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session, a new private folder
    is created and set as the checkpoint directory. A cluster session without
    the setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="siteledger-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{shared_root(spark)}/siteledger/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a table to a new run folder of ``job`` and read it back, which cuts its lineage."""
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
