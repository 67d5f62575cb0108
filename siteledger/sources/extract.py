"""Extraction of every site's configuration tables into a staging area.

Each site keeps its own configuration store; the staging area holds one dataset per
entity with all sites, every value as text, tagged with ``site_id`` and
``site_name`` and stored by site (``<staging>/<entity>/site_id=<n>/``).
Re-running replaces each site's staged rows; it never appends.

Two kinds of source:

* :class:`JdbcSiteSource` reads each site's table over JDBC (partitioned
  reads when a numeric partition column is given). Sites are extracted one
  table at a time in a small thread pool; a site that fails is recorded and
  the others go on.
* :class:`LandingSource` reads tables that already hold all sites (a landing
  zone with a ``site_id`` column). One job per entity stages every site; if
  it fails, that entity's sites are staged one by one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.text import stringify
from siteledger.session import new_run_dir
from siteledger.sinks.tables import replace_site, replace_sites
from siteledger.sources.tables import SITE_ENTITIES, read_table

log = logging.getLogger(__name__)

STATUS_SCHEMA = "entity string, site_id int, site_name string, status string, rows_staged bigint"


@dataclass
class JdbcSiteSource:
    """Site tables read over JDBC.

    ``url`` builds a site's JDBC URL from its row in the sites table (for
    example from db_host, db_port and db_name); ``table`` names an entity's
    table at a site; ``options`` are passed to every read (user, password,
    driver, fetchsize, ...); ``partitioning`` optionally maps an entity to
    (numeric column, lower bound, upper bound, partitions) for parallel reads;
    bounds given as None are read from the site's table first.
    """

    url: Callable[[Row], str]
    table: Callable[[str, Row], str]
    options: Mapping[str, str]
    partitioning: Mapping[str, tuple[str, int | None, int | None, int]] | None = None

    def _reader(self, spark: SparkSession, site: Row):
        return spark.read.format("jdbc").option("url", self.url(site)).options(**self.options)

    def read(self, spark: SparkSession, entity: str, site: Row) -> DataFrame:
        table = self.table(entity, site)
        reader = self._reader(spark, site).option("dbtable", table)
        part = (self.partitioning or {}).get(entity)
        if part:
            column, lower, upper, n = part
            if lower is None or upper is None:
                bounds = (self._reader(spark, site)
                          .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
                          .load().first())
                lower, upper = bounds["lo"], bounds["hi"]
            if lower is not None and upper is not None:
                reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                          .option("upperBound", upper).option("numPartitions", n))
        return reader.load()


@dataclass
class LandingSource:
    """Site tables landed together: ``<root>/<entity>.parquet`` with ``site_id``."""

    root: str

    def read_all(self, spark: SparkSession, entity: str) -> DataFrame:
        return read_table(spark, self.root, entity)

    def read(self, spark: SparkSession, entity: str, site: Row) -> DataFrame:
        return self.read_all(spark, entity).where(F.col("site_id") == site.site_id).drop("site_id")


def staged_text(df: DataFrame, site_id: int, site_name: str) -> DataFrame:
    """One site's source rows as text with site_id and site_name added."""
    body = stringify(df.drop("site_id", "site_name"))
    return body.select(*body.columns, F.lit(site_name).alias("site_name"),
                       F.lit(site_id).cast("int").alias("site_id"))


def _site_rows(sites: DataFrame) -> list[Row]:
    # The site list is configuration (a dozen rows), read once on the driver.
    return sites.select("site_id", *[c for c in sites.columns if c != "site_id"]).collect()


def extract_sites(spark: SparkSession, sites: DataFrame, source, staging: str,
                  entities: Iterable[str] = SITE_ENTITIES, threads: int = 4) -> DataFrame:
    """Stage every entity of every site; returns one status row per entity and site.

    Columns: entity, site_id, site_name, status ('ok' or 'failed'),
    rows_staged (rows staged for that site, 0 when none or failed).
    """
    site_rows = _site_rows(sites)
    entities = list(entities)
    if hasattr(source, "read_all"):
        statuses = _extract_landing(spark, site_rows, source, staging, entities, threads)
    else:
        statuses = _extract_per_site(spark, site_rows, source, staging, entities, threads)
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def _extract_landing(spark, site_rows, source, staging, entities, threads):
    names = spark.createDataFrame([(r.site_id, r.site_name) for r in site_rows],
                                  "_sid int, site_name string")

    def one(entity: str):
        root = f"{staging}/{entity}"
        try:
            df = source.read_all(spark, entity)
            body = stringify(df.drop("site_name"), keep=("site_id",))
            # The site list is configuration of fixed, small size.
            named = body.join(F.broadcast(names), body["site_id"] == names["_sid"], "left").drop("_sid")
            replace_sites(named, root, [r.site_id for r in site_rows])
            # One row per site: the staged rows counted back from the files.
            counts = {r.site_id: r["count"] for r in
                      spark.read.parquet(root).groupBy("site_id").count().collect()}
            return [(entity, r.site_id, r.site_name, "ok", int(counts.get(r.site_id, 0))) for r in site_rows]
        except Exception as err:
            log.error("staging %s for all sites failed, trying each: %s", entity, err)
            return [_stage_site(spark, source, staging, entity, r) for r in site_rows]

    # Entities are independent jobs; running a few at once keeps the cluster
    # busy while small tables are staged.
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return [row for rows in pool.map(one, entities) for row in rows]


def _stage_site(spark, source, staging: str, entity: str, site: Row) -> tuple:
    """Stage one entity of one site; returns its status row."""
    try:
        df = staged_text(source.read(spark, entity, site), site.site_id, site.site_name)
        rows = replace_site(df, f"{staging}/{entity}", site.site_id)
        return (entity, site.site_id, site.site_name, "ok", int(rows))
    except Exception as err:
        log.error("staging %s of site %s failed: %s", entity, site.site_id, err)
        return (entity, site.site_id, site.site_name, "failed", 0)


def _extract_per_site(spark, site_rows, source, staging, entities, threads):
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(_stage_site, spark, source, staging, e, s) for e in entities for s in site_rows]
        return [f.result() for f in futures]


ATTEMPT_SCHEMA = "attempt int, site_id int, site_name string, port int, status string, rows_staged bigint"


def extract_with_retry(spark: SparkSession, sites: DataFrame, source, staging: str, attempts: int = 2,
                       common_port: int = 3306, entities: Iterable[str] = SITE_ENTITIES,
                       threads: int = 4) -> DataFrame:
    """Stage all sites, then try those that failed again, up to ``attempts`` times.

    A site is staged as a whole: its tables are first written beside the staging
    area, and replace the staged ones only when all of them are complete. A
    site that fails keeps what it had, and a retry does not touch the others.
    Returns one row per attempt and site tried, with the site's port (or the
    common one) and its rows over all tables. The log has each failure's reason.
    """
    entities = list(entities)
    pending = _site_rows(sites)
    report = []
    for attempt in range(1, attempts + 1):
        if not pending:
            break
        incoming = f"{new_run_dir(spark, 'incoming')}/staging"
        # The first attempt takes every site, so one job for each entity serves all of them.
        stage = _extract_landing if attempt == 1 and hasattr(source, "read_all") else _extract_per_site
        statuses = stage(spark, pending, source, incoming, entities, threads)
        failed = {site for _, site, _, status, _ in statuses if status != "ok"}
        good = [r.site_id for r in pending if r.site_id not in failed]
        if good:
            for entity in entities:
                rows = read_staged(spark, incoming, entity).where(F.col("site_id").isin(good))
                replace_sites(rows, f"{staging}/{entity}", good)
        for r in pending:
            port = common_port if r.db_port is None else r.db_port
            rows = 0 if r.site_id in failed else sum(n for _, site, _, _, n in statuses if site == r.site_id)
            report.append((attempt, r.site_id, r.site_name, port, "failed" if r.site_id in failed else "ok", rows))
        pending = [r for r in pending if r.site_id in failed]
    return spark.createDataFrame(report, ATTEMPT_SCHEMA)


def read_staged(spark: SparkSession, staging: str, entity: str) -> DataFrame:
    """A staged entity for all sites, ``site_id`` first; columns some sites
    lack read as NULL for them."""
    df = spark.read.option("mergeSchema", "true").parquet(f"{staging}/{entity}")
    return df.select("site_id", *[c for c in df.columns if c != "site_id"])


#: Spark's error conditions for a table or path that does not exist.
NOT_FOUND = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")
DICTIONARY_STATUS_SCHEMA = "dictionary string, target string, status string, rows bigint, columns array<string>"


def extract_dictionaries(spark: SparkSession, sources: Mapping[str, str], read: Callable[[str], DataFrame],
                         staging: str, renames: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Copy global dictionaries into the staging area, types kept.

    ``sources`` maps each source table name to its staged name; ``read``
    loads a source table (for example a JDBC read of ``schema.table``) and
    may raise, in which case the dictionary is skipped and reported: as
    'missing' if Spark finds no such table or path, else as 'failed'. Columns keep their order; explicit
    renames apply first and the other names are cleaned to letters, digits
    and underscore. Returns one status row per dictionary.
    """
    from siteledger.functions.text import sanitize_columns

    out = []
    for source, target in sources.items():
        try:
            df = read(source)
        except Exception as err:
            log.warning("dictionary %s not copied: %s", source, err)
            absent = isinstance(err, AnalysisException) and err.getCondition() in NOT_FOUND
            out.append((source, target, "missing" if absent else "failed", 0, []))
            continue
        clean = sanitize_columns(df, (renames or {}).get(source))
        obs = Observation()
        clean.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
            .parquet(f"{staging}/{target}")
        out.append((source, target, "ok", int(obs.get["rows"]), list(clean.columns)))
    return spark.createDataFrame(out, DICTIONARY_STATUS_SCHEMA)
