"""Counts over the hierarchy of business attributes: each attribute with all that lies below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.operators.joins import collated_mapping, spread_left_join
from siteledger.session import stored


def reachable(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """All pairs (``above``, ``below``) where following ``parent`` from below leads to above.

    A parent that is no node ends the path. Each pass joins the paths found so
    far end to end, so their length doubles, and a loop adds nothing new once
    it has been walked: the search ends after about log2(depth) passes. A node
    on a loop is below itself.
    """
    steps = nodes.select(F.col(parent).alias("above"), F.col(node).alias("below"))
    pairs = stored(steps.join(nodes.select(F.col(node).alias("above")), "above", "left_semi").distinct(), "hierarchy")
    known = pairs.count()
    while True:
        longer = pairs.toDF("above", "via").join(pairs.toDF("via", "below"), "via").select("above", "below")
        pairs = stored(pairs.union(longer).distinct(), "hierarchy")
        found = pairs.count()
        if found == known:
            return pairs
        known = found


def attribute_rollup(attributes: DataFrame, rules: DataFrame, links: DataFrame, points: DataFrame) -> DataFrame:
    """For each attribute: how many attributes are below it, and the distinct
    rules and linked points that belong to it or to one of those.

    Rules name their attribute, which is matched ignoring case and accents.
    Rules and points are reduced to distinct ones for each attribute before
    they are copied to the attributes above, at most once for each.
    """
    pairs = reachable(attributes)
    ids = attributes.select(F.col("id").alias("attribute_id"))
    covers = pairs.toDF("attribute_id", "member").union(ids.select("attribute_id", F.col("attribute_id").alias("member"))).distinct()

    names = collated_mapping(rules.select("business_attribute"), attributes.select("name", F.col("id").alias("member")), [("business_attribute", "name")])
    owned = rules.select("site_id", "id", "business_attribute").join(names.drop("name"), "business_attribute").select("site_id", "id", "member").distinct()
    used = spread_left_join(links.select("site_id", "tag_id", "aggregation_relation_id"), owned.toDF("b_site", "b_id", "member"),
                            [("site_id", "b_site"), ("aggregation_relation_id", "b_id")])
    linked = (used.filter("member is not null").select("site_id", F.col("tag_id").alias("id"), "member").distinct()
              .join(points.select("site_id", "id"), ["site_id", "id"], "left_semi"))

    def count(members: DataFrame, name: str) -> DataFrame:
        return members.join(covers, "member").select("attribute_id", "site_id", "id").distinct().groupBy("attribute_id").agg(F.count("*").alias(name))

    below = pairs.groupBy(F.col("above").alias("attribute_id")).agg(F.count_if(F.expr("above <> below")).alias("below"), F.bool_or(F.expr("above = below")).alias("in_loop"))
    rows = attributes.select(F.col("id").alias("attribute_id"), "name")
    for part in (below, count(owned, "rules"), count(linked, "points")):
        rows = rows.join(part, "attribute_id", "left")
    return rows.select("attribute_id", "name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("below", "rules", "points")),
                       F.coalesce("in_loop", F.lit(False)).alias("in_loop"))
