"""Writers for staged tables, ledgers, snapshots and exports.

Layouts (all Parquet unless noted):

* staged and ledger tables: ``<root>/site_id=<n>/``; refreshing a site
  replaces exactly that site's folder;
* snapshots: ``<store>/snapshot_id=<yyyyMMddHHmmss>/site_id=<n>/`` plus a
  manifest table ``<store>/_manifest/`` with one row per complete snapshot;
  the manifest row is written last, so readers never see a partial snapshot;
* exports: ``<root>/<name>_<yyyyMMddHHmmss>/site_id=<n>/`` as headed CSV.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SITE = "site_id"
#: The column of a consolidated ledger that names each row's site.
RECORD_SOURCE = "record_source"
#: Of stored ledgers and snapshots, which are much larger than the tables they are joined from.
COMPRESSION = "zstd"

#: Files that one task keeps open; beyond that, Spark sorts the remaining rows.
OPEN_FILES = 32
#: Small row groups bound what the open files of a task hold in memory.
ROW_GROUP_BYTES = 16 << 20
_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_lock = threading.Lock()
_writing: list[str] = []  # the session's own setting, once for each write that is under way


@contextmanager
def unsorted_parts(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes deal rows to the files of all parts as they come.

    Otherwise each task first sorts its whole rows by part, and spills them to disk.
    """
    with _lock:
        _writing.append(_writing[0] if _writing else spark.conf.get(_FILES_SETTING))
        spark.conf.set(_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        with _lock:
            own = _writing.pop()
            if not _writing:
                spark.conf.set(_FILES_SETTING, own)


def _observed_write(df: DataFrame, write) -> dict:
    """Run ``write(df)`` while counting rows and collecting the sites seen
    (a set of at most one entry per site)."""
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if SITE in df.columns:
        metrics.append(F.collect_set(F.col(SITE)).alias("sites"))
    with unsorted_parts(df.sparkSession):
        write(df.observe(obs, *metrics))
    stats = dict(obs.get)
    stats.setdefault("sites", [])
    return stats


def replace_sites(df: DataFrame, root: str, site_ids: Iterable[int] | None = None) -> dict:
    """Store ``df`` partitioned by site, replacing the rows of every site it holds.

    Sites listed in ``site_ids`` that have no rows in ``df`` are emptied.
    Other sites' folders are left untouched. Returns the row count and the
    sites written.
    """
    spark = df.sparkSession

    def write(frame: DataFrame) -> None:
        (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy(SITE).parquet(root, compression=COMPRESSION))

    stats = _observed_write(df, write)
    written = set(stats["sites"] or [])
    empty = spark.createDataFrame([], df.drop(SITE).schema)
    for site in sorted(set(site_ids or []) - written):
        empty.write.mode("overwrite").parquet(f"{root}/{SITE}={site}")
    return {"rows": stats["rows"], "sites": sorted(written)}


def replace_site(df: DataFrame, root: str, site_id: int) -> int:
    """Replace one site's rows in a site-partitioned table with ``df``'s rows.

    ``df`` may carry ``site_id`` (it is dropped) and may be empty, which
    empties the site.
    """
    rows = df.drop(SITE) if SITE in df.columns else df
    obs = Observation()
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .parquet(f"{root}/{SITE}={site_id}")
    return obs.get["rows"]


def read_site_table(spark: SparkSession, root: str, schema: T.StructType | None = None,
                    merge_schema: bool = False) -> DataFrame:
    """Read a site-partitioned table with ``site_id`` as its first column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    df = reader.parquet(root)
    return df.select(SITE, *[c for c in df.columns if c != SITE])


def site_table_schema(df: DataFrame) -> T.StructType:
    """The read schema of ``df`` stored by site: data columns, then ``site_id``."""
    fields = [f for f in df.schema.fields if f.name != SITE]
    site = next(f for f in df.schema.fields if f.name == SITE)
    return T.StructType(fields + [T.StructField(SITE, site.dataType, True)])


# ------------------------------------------------------------------ snapshots

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("site_ids", T.ArrayType(T.IntegerType())),
    T.StructField("rows", T.LongType()),
])


def snapshot_id(published_at: _dt.datetime) -> str:
    return published_at.strftime("%Y%m%d%H%M%S")


def snapshot_path(store: str, snapshot_id: str) -> str:
    return f"{store}/snapshot_id={snapshot_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Every complete snapshot of a store (empty when nothing is published)."""
    path = f"{store}/{MANIFEST}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def next_snapshot_time(spark: SparkSession, store: str,
                       now: _dt.datetime | None = None) -> _dt.datetime:
    """A publish time, to the second, later than every published one and not
    taken by the folder of a publish that failed."""
    now = (now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).replace(microsecond=0)
    latest = read_manifest(spark, store).agg(F.max("snapshot_ts")).first()[0]
    if latest is not None and now <= latest:
        now = latest + _dt.timedelta(seconds=1)
    while path_exists(spark, snapshot_path(store, snapshot_id(now))):
        now += _dt.timedelta(seconds=1)
    return now


def publish_snapshot(df: DataFrame, store: str, published_at: _dt.datetime | None = None,
                     site_ids: Iterable[int] = ()) -> dict:
    """Write ``df`` as a new immutable snapshot and append its manifest row.

    The snapshot id is the publish time as 14 digits. Publishing under an
    existing id fails (the folder must not exist). Rows are stored by site
    when ``df`` has a site column; the manifest row (id, time, sorted sites
    with rows, row count) is appended only after the data is complete, so a
    failed publish leaves no visible snapshot and earlier ones untouched.
    The manifest also lists ``site_ids``: sites whose part is complete though
    it may have no rows.
    """
    spark = df.sparkSession
    ts = (published_at or next_snapshot_time(spark, store)).replace(microsecond=0)
    sid = snapshot_id(ts)

    def write(frame: DataFrame) -> None:
        writer = frame.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES)
        if SITE in frame.columns:
            writer = writer.partitionBy(SITE)
        writer.parquet(snapshot_path(store, sid), compression=COMPRESSION)

    stats = _observed_write(df, write)
    row = (sid, ts, sorted({int(s) for s in [*(stats["sites"] or []), *site_ids]}), int(stats["rows"]))
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{store}/{MANIFEST}")
    return {"snapshot_id": sid, "snapshot_ts": ts, "site_ids": row[2], "rows": row[3]}


def read_snapshot(spark: SparkSession, store: str, snapshot_id: str,
                  site_id: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """One published snapshot, exactly as stored, or one site's rows of it.

    A single site's rows come without ``record_source``, which only tells
    sites apart.
    """
    path = snapshot_path(store, snapshot_id)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if SITE not in df.columns:
        return df
    df = df.select(SITE, *[c for c in df.columns if c != SITE])
    if site_id is not None:
        df = df.where(F.col(SITE) == site_id).drop(RECORD_SOURCE)
    return df


# ------------------------------------------------------------------ exports

# A spreadsheet holds 1,048,576 rows; one is the header.
SPREADSHEET_ROWS = 1_048_575

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',  # a quote inside text is doubled, as spreadsheets expect
}


def marked_text(df: DataFrame) -> DataFrame:
    """Put one more backslash before texts that would read as NULL (``\\N``, also with backslashes before it)."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def read_text(df: DataFrame) -> DataFrame:
    """Undo :func:`marked_text` on a CSV export that was read back."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, F.lit(2), F.length(c))).otherwise(c))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    column = lambda f: F.col("`" + f.name.replace("`", "``") + "`")
    return df.select(*(change(column(f)).alias(f.name) if isinstance(f.dataType, T.StringType) else column(f) for f in df.schema.fields))


def export_csv_by_site(df: DataFrame, root: str, name: str, stamp: str,
                       max_rows_per_file: int = SPREADSHEET_ROWS) -> tuple[str, dict]:
    """Write ``df`` as headed UTF-8 CSV, one folder per site, under a
    timestamped folder. Empty text stays distinct from NULL (written ``\\N``),
    and so does a text ``\\N``, which gets another backslash. Spaces are kept. Files are compressed with gzip.
    Returns the folder and the write statistics."""
    path = f"{root}/{name}_{stamp}"

    def write(frame: DataFrame) -> None:
        (frame.write.mode("errorifexists").options(**CSV_OPTIONS)
         .option("maxRecordsPerFile", max_rows_per_file).partitionBy(SITE).csv(path, compression="gzip"))

    return path, _observed_write(marked_text(df), write)


def write_csv_part(df: DataFrame, path: str, max_rows_per_file: int = SPREADSHEET_ROWS) -> None:
    """Write ``df`` as headed, gzip-compressed CSV into a new folder; without rows, one file holds the headings."""
    df = marked_text(df)
    part = df if df.head(1) else df.sparkSession.createDataFrame([], df.schema).coalesce(1)
    (part.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("maxRecordsPerFile", max_rows_per_file).csv(path, compression="gzip"))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the options it was written with; text may hold line breaks."""
    return read_text(spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path))
