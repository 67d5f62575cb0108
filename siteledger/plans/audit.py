"""Audit jobs over a data folder: counts, profiles, integrity and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions import snapshots as SF
from siteledger.functions.text import sanitized_names, stringify as text_of
from siteledger.operators import audit as A
from siteledger.operators import dependencies as D
from siteledger.operators import hierarchy
from siteledger.operators import ledgers as L
from siteledger.operators import site_profiles as P
from siteledger.operators import suggestions
from siteledger.session import stored
from siteledger.plans import incremental
from siteledger.sources.tables import SITE_ENTITIES, Tables


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per site of every site table, zero for sites without rows."""
    t = Tables(spark, data_dir)
    return A.row_counts(t.sites, {name: t[name] for name in SITE_ENTITIES})


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width per site and point column (longest text or heading + 2, at most 50)."""
    return A.column_widths(Tables(spark, data_dir).tag_points)


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point and rule cells longer than the 200-character staging width (tag_desc exempt)."""
    t = Tables(spark, data_dir)
    return A.width_violations({"tag_points": t.tag_points, "calc_rules": t.calc_rules})


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and reference: rows, NULL references and references to nothing."""
    t = Tables(spark, data_dir)
    return A.dangling_references(t.sites, {name: t[name] for name in SITE_ENTITIES})


def unlinked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points no rule links to (absent from the calculation ledger)."""
    t = Tables(spark, data_dir)
    return A.unlinked_points(t.tag_points, t.rule_tags)


def rules_without_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with no enabled service, with their service counts."""
    t = Tables(spark, data_dir)
    return A.rules_without_services(t.calc_rules, t.rule_services)


def join_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: calculation-ledger rows and how many found each lookup."""
    t = Tables(spark, data_dir)
    joined = L.calc_ledger_joined(t.rule_tags, t.tag_points, t.data_sources, t.calc_rules,
                                  t.business_attributes, t.equipment, t.workshop_codes,
                                  t.rule_services, t.interfaces)
    return L.join_match_rates(t.sites, joined)


def id_collisions_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids of each entity are reused across sites."""
    t = Tables(spark, data_dir)
    return A.id_collisions_across_sites(
        {name: t[name] for name in ("tag_points", "calc_rules", "equipment", "data_sources")})


def unmatched_dictionary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule attributes and equipment site-workshop pairs with no dictionary entry."""
    t = Tables(spark, data_dir)
    return A.unmatched_dictionary_names(t.calc_rules, t.business_attributes, t.equipment,
                                        t.workshop_codes)


def top_rules_by_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the ten rules linked to the most distinct points."""
    return A.top_rules_by_links(Tables(spark, data_dir).rule_tags)


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-point link rows that occur more than once."""
    return A.duplicate_links(Tables(spark, data_dir).rule_tags)


def ambiguous_rule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule names shared by several rules at one site."""
    return A.ambiguous_rule_names(Tables(spark, data_dir).calc_rules)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and point column: rows, NULLs, approximate distinct texts, longest text."""
    return A.approx_column_profile(Tables(spark, data_dir).tag_points)


def approx_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: rules, approximate distinct linked points, approximate link quantiles."""
    return A.approx_link_stats(Tables(spark, data_dir).rule_tags)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three repeatable sample rows of each site's calculation ledger."""
    t = Tables(spark, data_dir)
    # Every link gives at least one ledger row, so three links of each site are enough.
    links = t.rule_tags.select("site_id", F.col("tag_id").alias("tag"), F.col("aggregation_relation_id").alias("rule")).distinct()
    few = A.preview(links, 3, ["tag", "rule"]).drop("rn")
    ledger = incremental.build({name: t[name] for name in incremental.LINKED_BY}, F.broadcast(few)).drop("tag", "rule", "part")
    return A.preview(ledger, 3, ["aggregation_name", "tag_id", "tag_name"])


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per equipment and data source: points, rules, interfaces and consumers affected if it fails."""
    t = Tables(spark, data_dir)
    return D.outage_impact(t.equipment, t.data_sources, t.tag_points, t.rule_tags, t.calc_rules,
                           t.rule_services, t.interfaces)


def declared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule's declared numbers of data sources, equipment and points against the linked ones."""
    t = Tables(spark, data_dir)
    return D.declared_counts(t.calc_rules, t.rule_tags, t.tag_points, t.equipment, t.data_sources)


def cross_site_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings in which sites differ for calculation rules of the same name."""
    t = Tables(spark, data_dir)
    return D.cross_site_differences(t.calc_rules, t.rule_services)


# ------------------------------------------------------------------ column-level functions

def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table with every value as text, NULL kept."""
    return text_of(Tables(spark, data_dir).calc_rules)


# Explicit renames applied before cleaning: the business-attribute dictionary's
# id and name become the headings the ledger joins on.
ATTRIBUTE_RENAMES = {"id": "业务属性ID", "name": "业务属性名称"}


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned column names of the snapshot table and the attribute dictionary."""
    t = Tables(spark, data_dir)
    rows = []
    for table, renames in (("ledger_snapshots", {}), ("business_attributes", ATTRIBUTE_RENAMES)):
        names = t[table].columns
        for pos, (src, clean) in enumerate(zip(names, sanitized_names(names, renames)), start=1):
            rows.append((table, pos, src, clean))
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, clean_name string")


def site_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: table label, site recovered from it and sheet label."""
    s = Tables(spark, data_dir).sites
    label = SF.table_label(F.col("site_id"), F.col("site_name"))
    return s.select("site_id", label.alias("table_label"),
                    SF.site_from_label(label).alias("recovered_site"),
                    SF.sheet_label(F.col("site_id"), F.col("site_name")).alias("sheet_label"))


def attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business attribute with the rules and points of it and of all attributes below it."""
    t = Tables(spark, data_dir)
    return hierarchy.attribute_rollup(t.business_attributes, t.calc_rules, t.rule_tags, t.tag_points)


def suggest_names(spark: SparkSession, data_dir: str, distance: int = 2) -> DataFrame:
    """Names without a dictionary entry, each with the nearest entries within an edit distance."""
    t = Tables(spark, data_dir)
    unmatched = A.unmatched_dictionary_names(t.calc_rules, t.business_attributes, t.equipment, t.workshop_codes)
    return suggestions.suggest_names(unmatched, t.business_attributes, t.workshop_codes, distance)


def site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far any two sites use the same point texts, from one stored profile for each site."""
    points = Tables(spark, data_dir).tag_points
    texts = [f.name for f in points.schema.fields if f.dataType.typeName() == "string"]
    return P.site_overlap(stored(P.site_profiles(points, texts), "site_profiles"))
