"""Readers for the consolidated site tables, dictionaries and snapshots.

Every site entity is one table holding all sites, with ``site_id`` on each
row. IDs mean something only within a site, so every join between site
tables carries ``site_id`` in its condition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Site-scoped entities copied from every site, by alias letter used in
# the ledger joins: a points, b rules, c rule-point links, d interfaces,
# e services, f equipment, g data sources.
SITE_ENTITIES = (
    "tag_points",
    "calc_rules",
    "rule_tags",
    "rule_services",
    "interfaces",
    "equipment",
    "data_sources",
)

# Global dictionaries: y workshop codes, z business attributes.
DICTIONARIES = ("workshop_codes", "business_attributes")

SNAPSHOT_TABLE = "ledger_snapshots"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def scan_site_tables(df: DataFrame, site_ids: Iterable[int] | None = None,
                     columns: Iterable[str] | None = None) -> DataFrame:
    """One entity restricted to chosen sites and columns.

    The site filter and the column list reach the Parquet scan as a pushed
    filter and a pruned read schema (and prune ``site_id=`` folders of a
    staged, site-partitioned table).
    """
    if site_ids is not None:
        df = df.where(F.col("site_id").isin(list(site_ids)))
    cols = ["site_id"] + [c for c in (columns or df.columns) if c != "site_id"]
    return df.select(*cols)
