"""Ledger jobs over a data folder: build, store by site and read back.

Each job takes a session and the folder holding the site tables and
dictionaries (``<data_dir>/<table>.parquet``), and returns a DataFrame.
Jobs that store a table write it below the session's shared folder
(``spark.checkpoint.dir``) in a new run folder, and return the stored rows;
reading the written table back also cuts the lineage of the wide join.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import ledgers as L
from siteledger.operators.audit import row_counts
from siteledger.session import new_run_dir
from siteledger.sinks.tables import read_site_table, replace_sites, site_table_schema
from siteledger.sources.tables import Tables

log = logging.getLogger(__name__)

# Inputs of the calculation ledger whose per-site row counts are reported.
CALC_INPUTS = ("rule_tags", "tag_points", "calc_rules")


def build_calc_ledger(t: Tables) -> DataFrame:
    """The calculation ledger of all sites, as a lazy plan."""
    return L.calc_ledger(t.rule_tags, t.tag_points, t.data_sources, t.calc_rules,
                         t.business_attributes, t.equipment, t.workshop_codes,
                         t.rule_services, t.interfaces)


def store_ledger(ledger: DataFrame, root: str, site_ids) -> DataFrame:
    """Store a ledger by site (each site's rows replace its previous rows,
    listed sites without rows are emptied) and return the stored rows."""
    schema = site_table_schema(ledger)
    stats = replace_sites(ledger, root, site_ids)
    log.info("stored %s rows for sites %s at %s", stats["rows"], stats["sites"], root)
    return read_site_table(ledger.sparkSession, root, schema)


def site_ids(t: Tables) -> list[int]:
    """The ids of the configured sites (a small, fixed list)."""
    return [r[0] for r in t.sites.select("site_id").distinct().collect()]


def report_counts(t: Tables, outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows per site of the ledger inputs and of the given outputs."""
    tables = {name: t[name] for name in CALC_INPUTS}
    tables.update(outputs)
    counts = row_counts(t.sites, tables)
    for r in counts.orderBy("table_name", "site_id").collect():
        log.info("rows %s site %s: %s", r.table_name, r.site_id, r.rows)
    return counts


def calc_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the calculation ledger of all sites, store it by site and return it.

    It is stored in ``<root>/calc_ledger``, where each site's rows replace
    those of an earlier run; without a root, in a new folder.
    """
    t = Tables(spark, data_dir)
    ledger = build_calc_ledger(t)
    stored = store_ledger(ledger, f"{root or new_run_dir(spark, 'calc_ledger')}/calc_ledger", site_ids(t))
    report_counts(t, {"calc_ledger": stored})
    return stored


def point_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the point ledger of all sites, store it by site in
    ``<root>/point_ledger`` (or a new folder) and return it."""
    t = Tables(spark, data_dir)
    ledger = L.point_ledger(t.tag_points, t.equipment, t.data_sources)
    return store_ledger(ledger, f"{root or new_run_dir(spark, 'point_ledger')}/point_ledger", site_ids(t))


def point_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported point ledger of all sites (NULL keys match each other)."""
    t = Tables(spark, data_dir)
    return L.point_ledger_export(t.tag_points, t.equipment, t.data_sources)


def project_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with their rule's and point's columns, selected by a narrow spec."""
    t = Tables(spark, data_dir)
    return L.link_rule_point(t.rule_tags, t.calc_rules, t.tag_points)
