"""Audits of site tables and ledgers: counts, profiles, integrity and samples.

Per-site results are built as aggregations over all sites at once, never as
a loop over sites, and never by shuffling on ``site_id`` alone (a dozen
sites would cap the parallelism at a dozen tasks): aggregates combine
map-side first, and per-site rankings take a local top-n per hash bucket
before the final per-site pick.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.text import as_text
from siteledger.operators.joins import bounded_broadcast, collated_mapping

SITE = "site_id"
# Buckets a group is split into before a per-group top-n.
TOP_N_BUCKETS = 64


def _site_grid(sites: DataFrame, names: Sequence[str], name_col: str) -> DataFrame:
    """Every site paired with every name (a small fixed grid)."""
    return (sites.select(SITE).distinct()
            .select(F.explode(F.array(*[F.lit(n) for n in names])).alias(name_col), SITE))


def row_counts(sites: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and site (repeats counted), zero for sites with none."""
    counts = None
    for name, df in tables.items():
        c = df.groupBy(SITE).count().select(F.lit(name).alias("table_name"), SITE,
                                            F.col("count").alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    grid = _site_grid(sites, list(tables), "table_name")
    return (grid.join(counts, ["table_name", SITE], "left")
            .select("table_name", SITE, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def column_widths(df: DataFrame, cap: int = 50, pad: int = 2) -> DataFrame:
    """Display width per site and column: min(max(longest text, heading) + pad, cap).

    Values are taken as text; NULL counts as length 0.
    """
    cols = [f for f in df.schema.fields if f.name != SITE]
    longest = df.groupBy(SITE).agg(*[
        F.coalesce(F.max(F.length(as_text(F.col(f"`{f.name}`"), f.dataType))), F.lit(0)).alias(f"w{i}")
        for i, f in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"w{i}").alias("w"))
                      for i, f in enumerate(cols)])
    return (longest.select(SITE, F.inline(pairs))
            .select(SITE, "column_name",
                    F.least(F.greatest(F.col("w"), F.length("column_name")) + pad, F.lit(cap))
                    .cast("int").alias("width")))


def width_violations(tables: Mapping[str, DataFrame], limit: int = 200,
                     exempt: Sequence[str] = ("tag_desc",), id_col: str = "id") -> DataFrame:
    """Cells whose text is longer than ``limit`` characters.

    One row per row and column over every column but ``site_id`` and the
    exempt ones: table_name, site_id, id, column_name, length. Each row's
    cells are checked in one pass (no shuffle).
    """
    out = None
    for name, df in tables.items():
        cols = [f for f in df.schema.fields if f.name not in (SITE, *exempt)]
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.length(as_text(F.col(f"`{f.name}`"), f.dataType)).alias("length"))
                          for f in cols])
        v = (df.select(SITE, F.col(id_col).cast("bigint").alias("id"),
                       F.filter(cells, lambda x: x["length"] > limit).alias("cells"))
             .where(F.size("cells") > 0)
             .select(F.lit(name).alias("table_name"), SITE, "id", F.inline("cells"))
             .select("table_name", SITE, "id", "column_name", F.col("length").cast("int")))
        out = v if out is None else out.unionByName(v)
    return out


# ------------------------------------------------------------------ references

# Site-scoped references: (name, source table, column, target table, target column).
REFERENCES = (
    ("rule_tags.tag_id", "rule_tags", "tag_id", "tag_points", "id"),
    ("rule_tags.aggregation_relation_id", "rule_tags", "aggregation_relation_id", "calc_rules", "id"),
    ("rule_services.agg_relation_id", "rule_services", "agg_relation_id", "calc_rules", "id"),
    ("rule_services.interface_id", "rule_services", "interface_id", "interfaces", "id"),
    ("tag_points.equipment_id", "tag_points", "equipment_id", "equipment", "id"),
    ("tag_points.device_id", "tag_points", "device_id", "data_sources", "id"),
)


def dangling_references(sites: DataFrame, tables: Mapping[str, DataFrame],
                        references=REFERENCES) -> DataFrame:
    """Per reference and site: rows, NULL references and dangling ones.

    Targets count only at the same site. Both sides are reduced to one row
    per key before the join, so neither a frequent key nor NULLs pile up in
    one task.
    """
    out = None
    for name, src, col, tgt, tcol in references:
        keys = (tables[tgt].select(F.col(SITE).alias("_s"), F.col(tcol).alias("_k"))
                .where(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
        s = tables[src].groupBy(SITE, F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        j = s.join(keys, (s[SITE] == keys["_s"]) & (s["_v"] == keys["_k"]), "left")
        c = j.groupBy(SITE).agg(
            F.sum("_n").alias("total_rows"),
            F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias("null_rows"),
            F.sum(F.when(F.col("_v").isNotNull() & F.col("_hit").isNull(), F.col("_n"))).alias("dangling_rows"),
        ).withColumn("reference", F.lit(name))
        out = c if out is None else out.unionByName(c)
    grid = _site_grid(sites, [r[0] for r in references], "reference")
    return (grid.join(out, ["reference", SITE], "left")
            .select("reference", SITE,
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_rows", "null_rows", "dangling_rows")]))


def unlinked_points(points: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct points that no link at their site refers to."""
    p = points.select(SITE, F.col("id").alias("point_id")).distinct()
    l = links.select(F.col(SITE).alias("_s"), F.col("tag_id").alias("_t")).where(F.col("_t").isNotNull())
    return p.join(l, (p[SITE] == l["_s"]) & (p["point_id"] == l["_t"]), "left_anti")


def rules_without_services(rules: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct rules none of whose services is enabled, with their service count."""
    per_rule = services.groupBy(F.col(SITE).alias("_s"), F.col("agg_relation_id").alias("_r")).agg(
        F.count(F.lit(1)).alias("services"), F.count_if(F.col("is_enable") == 1).alias("_enabled"))
    r = rules.select(SITE, F.col("id").alias("rule_id")).distinct()
    j = r.join(per_rule, (r[SITE] == per_rule["_s"]) & (r["rule_id"] == per_rule["_r"]), "left")
    return (j.where(F.coalesce("_enabled", F.lit(0)) == 0)
            .select(SITE, "rule_id", F.coalesce("services", F.lit(0)).cast("bigint").alias("services")))


def id_collisions_across_sites(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity: distinct ids, ids present at two or more sites, most sites per id."""
    out = None
    for name, df in tables.items():
        per_id = df.select("id", SITE).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        c = per_id.agg(F.count(F.lit(1)).alias("distinct_ids"),
                       F.count_if(F.col("n") >= 2).alias("shared_ids"),
                       F.coalesce(F.max("n"), F.lit(0)).cast("int").alias("max_sites")) \
            .select(F.lit(name).alias("entity"), "distinct_ids", "shared_ids", "max_sites")
        out = c if out is None else out.unionByName(c)
    return out


def unmatched_dictionary_names(rules: DataFrame, attributes: DataFrame, equipment: DataFrame,
                               workshops: DataFrame) -> DataFrame:
    """Names that find no dictionary entry, ignoring case and accents.

    ``attribute``: a rule's business attribute against attribute names;
    ``workshop``: equipment (base_name, workshop) against workshop codes.
    One row per distinct (lookup, site, values) with the rows carrying it.
    """
    attr = (rules.where(F.col("business_attribute").isNotNull())
            .groupBy(SITE, F.col("business_attribute").alias("value1")).count())
    attr_hits = collated_mapping(attr, attributes.select(F.col("name").alias("_n")),
                                 [("value1", "_n")]).select("value1").distinct()
    attr_miss = (attr.join(bounded_broadcast(attr_hits), "value1", "left_anti")
                 .select(F.lit("attribute").alias("lookup"), SITE, "value1",
                         F.lit(None).cast("string").alias("value2"), F.col("count").alias("rows")))
    ws = (equipment.where(F.col("base_name").isNotNull() & F.col("workshop").isNotNull())
          .groupBy(SITE, F.col("base_name").alias("value1"), F.col("workshop").alias("value2")).count())
    ws_hits = collated_mapping(ws, workshops.select(F.col("base_name").alias("_b"),
                                                    F.col("workshop_name").alias("_w")),
                               [("value1", "_b"), ("value2", "_w")]).select("value1", "value2").distinct()
    ws_miss = (ws.join(bounded_broadcast(ws_hits), ["value1", "value2"], "left_anti")
               .select(F.lit("workshop").alias("lookup"), SITE, "value1", "value2",
                       F.col("count").alias("rows")))
    return attr_miss.unionByName(ws_miss)


# ------------------------------------------------------------------ rankings and samples

def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", buckets: int = TOP_N_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``, numbered 1..n.

    Each group is first split into ``buckets`` by a row hash and cut to its
    local top ``n``; the final per-group pick sees at most ``n * buckets`` rows,
    so a large group never sorts in one task.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    final = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n)
            .withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)
            .drop("_bucket", "_local"))


def top_rules_by_links(links: DataFrame, n: int = 10) -> DataFrame:
    """Per site, the ``n`` rules linked to the most distinct points (ties by id)."""
    counts = links.groupBy(SITE, F.col("aggregation_relation_id").alias("rule_id")).agg(
        F.count_distinct("tag_id").alias("tag_count"))
    top = top_n_per_group(counts, [SITE], [F.desc("tag_count"), F.asc("rule_id")], n)
    return top.select(SITE, F.col("rank").cast("int"), "rule_id", F.col("tag_count").cast("bigint"))


def duplicate_links(links: DataFrame) -> DataFrame:
    """Whole link rows that occur more than once, with their number of copies."""
    cols = links.columns
    return (links.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*cols, "copies"))


def ambiguous_rule_names(rules: DataFrame) -> DataFrame:
    """Rule names used by two or more distinct rule ids at one site."""
    per_name = (rules.where(F.col("aggregation_name").isNotNull())
                .select(SITE, "aggregation_name", "id").distinct()
                .groupBy(SITE, "aggregation_name")
                .agg(F.sort_array(F.collect_list("id")).alias("rule_ids")))
    return per_name.where(F.size("rule_ids") >= 2)


def preview(ledger: DataFrame, n: int = 3, columns: Sequence[str] = ()) -> DataFrame:
    """Up to ``n`` rows of each site's ledger, numbered ``rn``; the same rows
    on every run over the same data (ordered by a row hash, then the row)."""
    order = [F.xxhash64(*[F.col(f"`{c}`") for c in ledger.columns])] + \
        [F.col(f"`{c}`").asc_nulls_first() for c in ledger.columns]
    top = top_n_per_group(ledger, [SITE], order, n, rank_col="rn")
    return top.select(SITE, F.col("rn").cast("int"), *(columns or [c for c in ledger.columns if c != SITE]))


# ------------------------------------------------------------------ approximate profiles

def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site and column: rows, NULLs and longest text (exact) and an
    approximate count of distinct non-NULL texts (HyperLogLog++, relative
    standard deviation ``rsd``).

    Each row is unpivoted into one (column, text) cell per column inside its
    task, so every (site, column) group keeps one small sketch; a wide row
    of sketches per site is much slower to build and merge.
    """
    cols = [f for f in df.schema.fields if f.name != SITE]
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               as_text(F.col(f"`{f.name}`"), f.dataType).alias("v")) for f in cols])
    long = df.select(SITE, F.inline(cells))
    return (long.groupBy(SITE, "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"),
        F.approx_count_distinct("v", rsd).cast("double").alias("distinct_estimate"),
        F.coalesce(F.max(F.length("v")), F.lit(0)).cast("int").alias("max_length"))
        .select(SITE, "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                "distinct_estimate", "max_length"))


def approx_link_stats(links: DataFrame, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Per site: exact rule count, approximate distinct linked points and
    approximate median and 99th percentile of links per rule."""
    per_rule = links.groupBy(SITE, "aggregation_relation_id").agg(F.count(F.lit(1)).alias("links"))
    rules = per_rule.groupBy(SITE).agg(
        F.count(F.lit(1)).alias("rules"),
        F.percentile_approx("links", [0.5, 0.99], accuracy).alias("q"))
    tags = links.groupBy(SITE).agg(F.approx_count_distinct("tag_id", rsd).cast("double")
                                   .alias("distinct_tags_estimate"))
    return (rules.join(tags, SITE)
            .select(SITE, F.col("rules").cast("bigint"), "distinct_tags_estimate",
                    F.col("q")[0].cast("bigint").alias("median_links"),
                    F.col("q")[1].cast("bigint").alias("p99_links")))
