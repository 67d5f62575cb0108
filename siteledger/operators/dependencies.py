"""What depends on what within a site: assets, points, rules and interfaces.

References are reduced to distinct keys before every join, so a rule or an
asset that holds a large share of the rows costs one row for each thing it
refers to, and the counts combine map-side. NULL references are dropped first
and those that point to nothing fall out of the inner joins. A key that is
still heavy meets a plain inner join, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The point column that refers to each kind of asset.
ASSET_REFERENCES = (("equipment", "equipment_id"), ("data_source", "device_id"))


def assets(equipment: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct assets of both kinds: asset_type, site_id, asset_id."""
    parts = [df.select(F.lit(kind).alias("asset_type"), "site_id", F.col("id").alias("asset_id"))
             for (kind, _), df in zip(ASSET_REFERENCES, (equipment, sources))]
    return parts[0].unionByName(parts[1]).distinct()


def point_assets(points: DataFrame) -> DataFrame:
    """The assets that each point refers to: site_id, tag_id, asset_type, asset_id."""
    references = F.array(*[F.struct(F.lit(kind).alias("asset_type"), F.col(column).alias("asset_id"))
                           for kind, column in ASSET_REFERENCES])
    return (points.select("site_id", F.col("id").alias("tag_id"), F.inline(references))
            .where(F.col("asset_id").isNotNull()).distinct())


def rule_points(links: DataFrame) -> DataFrame:
    """Distinct links: site_id, rule_id, tag_id."""
    return (links.select("site_id", F.col("aggregation_relation_id").alias("rule_id"), "tag_id")
            .where("rule_id IS NOT NULL AND tag_id IS NOT NULL").distinct())


def outage_impact(equipment: DataFrame, sources: DataFrame, points: DataFrame, links: DataFrame,
                  rules: DataFrame, services: DataFrame, interfaces: DataFrame) -> DataFrame:
    """For every equipment and data source, what is affected if it fails.

    Counts the points on the asset, the rules linked to those points and the
    interfaces that the rules' enabled services use, and lists the consumers
    those interfaces serve. An asset that nothing depends on has zeros.
    """
    asset = ["asset_type", "site_id", "asset_id"]
    known = assets(equipment, sources)
    on_asset = point_assets(points).join(known, asset, "left_semi")
    known_rules = rules.select("site_id", F.col("id").alias("rule_id")).distinct()
    linked = rule_points(links).join(known_rules, ["site_id", "rule_id"], "left_semi")
    asset_rules = on_asset.join(linked, ["site_id", "tag_id"]).select(*asset, "rule_id").distinct()
    served = (services.where("is_enable = 1")
              .select("site_id", F.col("agg_relation_id").alias("rule_id"), "interface_id").distinct()
              .join(interfaces.select("site_id", F.col("id").alias("interface_id"), "service_type").distinct(),
                    ["site_id", "interface_id"]))
    asset_interfaces = (asset_rules.join(served, ["site_id", "rule_id"])
                        .select(*asset, "interface_id", "service_type").distinct())

    counts = ("points", "rules", "interfaces")
    return (known
            .join(on_asset.groupBy(*asset).agg(F.count("tag_id").alias("points")), asset, "left")
            .join(asset_rules.groupBy(*asset).agg(F.count("rule_id").alias("rules")), asset, "left")
            .join(asset_interfaces.groupBy(*asset).agg(
                F.count_distinct("interface_id").alias("interfaces"),
                F.array_sort(F.collect_set("service_type")).alias("consumers")), asset, "left")
            .select(*asset, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("consumers", F.array().cast("array<string>")).alias("consumers")))


def declared_counts(rules: DataFrame, links: DataFrame, points: DataFrame, equipment: DataFrame,
                    sources: DataFrame) -> DataFrame:
    """Each rule's declared numbers of sources, equipment and points beside the linked ones.

    ``consistent`` is true only if all three agree; an undeclared number
    agrees with nothing.
    """
    rule = ["site_id", "rule_id"]
    known_points = points.select("site_id", F.col("id").alias("tag_id")).distinct()
    linked = rule_points(links).join(known_points, ["site_id", "tag_id"], "left_semi")
    tags = linked.groupBy(*rule).agg(F.count("tag_id").alias("tags"))
    on_asset = point_assets(points).join(assets(equipment, sources), ["asset_type", "site_id", "asset_id"], "left_semi")
    rule_assets = (linked.join(on_asset, ["site_id", "tag_id"])
                   .select(*rule, "asset_type", "asset_id").distinct()
                   .groupBy(*rule).agg(F.count_if(F.col("asset_type") == "data_source").alias("sources"),
                                       F.count_if(F.col("asset_type") == "equipment").alias("equipment")))
    declared = rules.select("site_id", F.col("id").alias("rule_id"), "datasource_num", "equipment_num", "tag_num").distinct()
    found = ("sources", "equipment", "tags")
    agree = F.expr("datasource_num = sources AND equipment_num = equipment AND tag_num = tags")
    return (declared.join(tags, rule, "left").join(rule_assets, rule, "left")
            .select(*declared.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in found])
            .withColumn("consistent", F.coalesce(agree, F.lit(False))))


#: Settings of a rule that sites should agree on: its own, and those of its services.
RULE_SETTINGS = ("business_attribute", "aggregation_dimension", "application_agency")
SERVICE_SETTINGS = ("statistics_type", "statistics_mode")


def cross_site_differences(rules: DataFrame, services: DataFrame) -> DataFrame:
    """Settings in which sites differ for rules of the same name.

    One row for each differing setting and each site that has the name, with
    the site's distinct values. Rules and services are reduced to distinct
    values before they are grouped, and a name's list has one entry per site.
    """
    def cells(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
        settings = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
        return df.select("aggregation_name", "site_id", F.inline(settings)).distinct()

    named = rules.where(F.col("aggregation_name").isNotNull())
    rule_ids = named.select("site_id", "id", "aggregation_name").distinct()
    used = services.select("site_id", F.col("agg_relation_id").alias("id"), *SERVICE_SETTINGS).distinct()
    values = cells(named, RULE_SETTINGS).unionByName(
        cells(rule_ids.join(used, ["site_id", "id"], "left"), SERVICE_SETTINGS))
    by_site = (values.groupBy("aggregation_name", "field", "site_id")
               .agg(F.array_sort(F.collect_set("value")).alias("values")))
    return (by_site.groupBy("aggregation_name", "field")
            .agg(F.collect_list(F.struct("site_id", "values")).alias("sites"))
            .where(F.size(F.array_distinct("sites.values")) > 1)
            .select("aggregation_name", "field", F.inline("sites")))
