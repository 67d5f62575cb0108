"""Single lookups of the ledger joins, as jobs over a data folder.

Each enriches one site table with one other table (or dictionary) the way
the calculation ledger does: a site-scoped left join that keeps unmatched
rows once and multiplies rows with several matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import ledgers as L
from siteledger.operators.joins import hot_key_rows, hot_keys, spread_left_join
from siteledger.sources.tables import Tables


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-point links with their point (tag_name, equipment_id) at the same site."""
    t = Tables(spark, data_dir)
    c = L.prefixed(t.rule_tags, "c", {"site_id", "aggregation_relation_id", "tag_id"})
    a = L.prefixed(t.tag_points, "a", {"site_id", "id", "tag_name", "equipment_id"})
    threshold = hot_key_rows(spark)
    j = spread_left_join(c, a, [("c__site_id", "a__site_id"), ("c__tag_id", "a__id")],
                         hot=hot_keys(t.rule_tags, ["site_id", "tag_id"], threshold))
    return j.selectExpr("c__site_id AS site_id", "c__aggregation_relation_id AS aggregation_relation_id",
                        "c__tag_id AS tag_id", "a__tag_name AS tag_name", "a__equipment_id AS equipment_id")


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with the id of the business attribute whose name matches theirs
    ignoring case and accents (not spaces)."""
    t = Tables(spark, data_dir)
    b = L.prefixed(t.calc_rules, "b", {"site_id", "id", "business_attribute"})
    return L.attribute_lookup(b, t.business_attributes).selectExpr(
        "b__site_id AS site_id", "b__id AS rule_id", "b__business_attribute AS business_attribute",
        "z__id AS attribute_id")


def lookup_by_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment with the workshop code whose (site name, workshop name) match
    its (base_name, workshop) ignoring case and accents."""
    t = Tables(spark, data_dir)
    f = L.prefixed(t.equipment, "f", {"site_id", "id", "base_name", "workshop"})
    return L.workshop_lookup(f, t.workshop_codes).selectExpr(
        "f__site_id AS site_id", "f__id AS id", "f__base_name AS base_name", "f__workshop AS workshop",
        "y__workshop_code AS workshop_code")


def expand_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule and service (disabled kept) with the service's interface."""
    t = Tables(spark, data_dir)
    b = L.prefixed(t.calc_rules, "b", {"site_id", "id"})
    return L.service_lookup(b, t.rule_services, t.interfaces, {"service_code", "is_enable"},
                            {"interface_code"}).selectExpr(
        "b__site_id AS site_id", "b__id AS rule_id", "e__service_code AS service_code",
        "e__is_enable AS is_enable", "d__interface_code AS interface_code")
