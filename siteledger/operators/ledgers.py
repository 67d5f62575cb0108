"""Ledgers: wide joins of the site tables with the dictionaries.

* calculation ledger: one row per rule-point link, with the point, its data
  source and equipment, the rule, its business attribute, workshop code,
  services and interfaces (48 text columns, declared by a :class:`LedgerSpec`);
* point ledger: every point with its matched equipment and data source;
* exported point ledger: the same join with NULL keys matching each other and
  the point's own data-source key;
* equipment ledger: every site's equipment rows in one table.

All joins are site-scoped left joins. The calculation ledger is planned as
two pre-joined sides, one per point and one per rule (with its services),
each joined once to the link table. Regrouping the eight lookups that way is
exact for left joins, because every lookup's condition refers only to the
table it hangs off.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.text import as_text_sql, quote
from siteledger.operators.codes import decode, encode, frequent_texts, text_columns_of
from siteledger.operators.joins import (
    bounded_broadcast,
    collated_mapping,
    hot_key_rows,
    hot_keys,
    plain_left_join,
    spread_left_join,
)


@dataclass(frozen=True)
class Column:
    """One ledger column: output name, source table alias, source column, heading."""

    name: str
    alias: str
    source: str
    heading: str


class LedgerSpec:
    """Declares which joined column fills each ledger column, in order.

    Aliases: a point, b rule, c rule-point link, d interface, e service,
    f equipment, g data source, y workshop code, z business attribute.
    """

    ALIASES = frozenset("abcdefgyz")

    def __init__(self, columns: Sequence[Column], width: int | None = None):
        self.columns = tuple(columns)
        self.width = width
        self.validate()

    def validate(self, inputs: Mapping[str, DataFrame] | None = None) -> None:
        """Check names, aliases, width and (given ``inputs``) source columns."""
        names = [c.name for c in self.columns]
        if len(set(names)) != len(names):
            raise ValueError("ledger spec repeats a column name")
        if self.width is not None and len(names) != self.width:
            raise ValueError(f"ledger spec has {len(names)} columns, expected {self.width}")
        bad = [c.alias for c in self.columns if c.alias not in self.ALIASES]
        if bad:
            raise ValueError(f"unknown source aliases {sorted(set(bad))}")
        for c in self.columns:
            if inputs is not None and c.alias in inputs and c.source not in inputs[c.alias].columns:
                raise ValueError(f"column {c.name!r}: {c.alias}.{c.source} does not exist")

    def needed(self, alias: str) -> set[str]:
        return {c.source for c in self.columns if c.alias == alias}

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name, alias, source, heading):
    return Column(name, alias, source, heading)


# The calculation ledger's 48 columns in order: stored name, source, and the
# heading used in spreadsheet exports.
CALC_LEDGER_SPEC = LedgerSpec([
    _c("base_name", "f", "base_name", "基地"),
    _c("aggregation_name", "b", "aggregation_name", "聚合名称"),
    _c("business_attribute_b", "b", "business_attribute", "聚合分类"),
    _c("aggregation_dimension", "b", "aggregation_dimension", "聚合维度"),
    _c("business_code", "b", "business_code", "聚合名称_编码"),
    _c("description", "b", "description", "描述"),
    _c("business_info1", "c", "business_info1", "辅助列1"),
    _c("business_info2", "c", "business_info2", "辅助列2"),
    _c("business_info3", "c", "business_info3", "辅助列3"),
    _c("workshop_section", "f", "workshop_section", "工段"),
    _c("equipment_name", "f", "equipment_name", "设备名称"),
    _c("equipment_sub_type", "f", "equipment_sub_type", "设备子类型"),
    _c("business_attribute_id", "z", "id", "聚合分类(能介)ID"),
    _c("tag_name", "a", "tag_name", "采集点名称"),
    _c("device_name", "g", "device_name", "数据源名称"),
    _c("tag_code", "a", "tag_code", "采集点编码"),
    _c("tag_id", "c", "tag_id", "采集点ID"),
    _c("equipment_id", "a", "equipment_id", "设备ID"),
    _c("workshop", "f", "workshop", "车间"),
    _c("workshop_code", "y", "workshop_code", "车间代码"),
    _c("equipment_code", "f", "equipment_code", "设备编码"),
    _c("verify_status", "a", "verify_status", "校验状态"),
    _c("general_attribute", "a", "general_attribute", "一般属性"),
    _c("business_attribute_a", "a", "business_attribute", "业务属性"),
    _c("classification", "a", "classification", "采集点分类"),
    _c("equipment_type", "f", "equipment_type", "设备类型"),
    _c("equipment_attribute", "f", "equipment_attribute", "设备属性（生产/厂务）"),
    _c("service_name", "e", "service_name", "服务名称"),
    _c("service_code", "e", "service_code", "服务编码"),
    _c("is_enable", "e", "is_enable", "服务是否启用"),
    _c("statistics_type", "e", "statistics_type", "统计类型"),
    _c("statistics_mode", "e", "statistics_mode", "计算方式"),
    _c("interface_name", "d", "interface_name", "接口名称"),
    _c("interface_code", "d", "interface_code", "接口编码"),
    _c("interface_type", "d", "interface_type", "接口类型"),
    _c("interface_url", "d", "interface_url", "接口URL"),
    _c("service_type", "d", "service_type", "接口服务对象"),
    _c("interface_topic", "d", "interface_topic", "接口topic"),
    _c("aggregation_code", "b", "aggregation_code", "聚合编码"),
    _c("application_agency", "b", "application_agency", "应用方"),
    _c("datasource_num", "b", "datasource_num", "数据源数量"),
    _c("equipment_num", "b", "equipment_num", "设备数量"),
    _c("tag_num", "b", "tag_num", "采集点数量"),
    _c("production_processes", "f", "production_processes", "工序"),
    _c("creator", "b", "creator", "创建人"),
    _c("updater", "b", "updater", "更新人"),
    _c("create_time", "b", "create_time", "创建时间"),
    _c("update_time", "b", "update_time", "更新时间"),
], width=48)

# A narrow spec over links, rules and points: the two business_attribute
# columns (the rule's and the point's) stay apart.
LINK_RULE_POINT_SPEC = LedgerSpec([
    _c("tag_id", "c", "tag_id", "采集点ID"),
    _c("aggregation_name", "b", "aggregation_name", "聚合名称"),
    _c("aggregation_code", "b", "aggregation_code", "聚合编码"),
    _c("business_attribute_b", "b", "business_attribute", "聚合分类"),
    _c("business_attribute_a", "a", "business_attribute", "业务属性"),
    _c("tag_name", "a", "tag_name", "采集点名称"),
])

# Dictionary columns the workshop lookup joins on, and the code it returns.
WORKSHOP_SITE, WORKSHOP_NAME, WORKSHOP_CODE = "base_name", "workshop_name", "workshop_code"
ATTRIBUTE_NAME = "name"


def prefixed(df: DataFrame, alias: str, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` of ``df`` renamed ``<alias>__<column>``."""
    cols = [c for c in df.columns if c in set(columns)]
    return df.selectExpr(*[f"{quote(c)} AS {quote(alias + '__' + c)}" for c in cols])


def text_columns(df: DataFrame, pairs: Sequence[tuple[str, str]], lead: Sequence[str] = ()) -> DataFrame:
    """One select: ``lead`` columns as they are, then each (source, name)
    pair as text. Built as one SQL expression list to keep planning cheap."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(*lead, *[f"{as_text_sql(quote(src), types[src])} AS {quote(name)}"
                                  for src, name in pairs])


def _text_select(df: DataFrame, spec: LedgerSpec, lead: Sequence[str] = ()) -> DataFrame:
    return text_columns(df, [(f"{c.alias}__{c.source}", c.name) for c in spec.columns], lead)


#: Columns whose texts are mostly the same few; the joins move codes for them.
SHARED_TEXTS = {
    "a": ("verify_status", "general_attribute", "business_attribute", "classification"),
    "f": ("base_name", "workshop", "workshop_section", "production_processes", "equipment_type", "equipment_sub_type",
          "equipment_attribute"),
}

#: Columns that tell points apart well enough to spread those without a key.
POINT_ID = ("a__site_id", "a__id")


def check_workshop_dictionary(workshops: DataFrame) -> None:
    """Fail unless the workshop dictionary has both of its join columns."""
    missing = [c for c in (WORKSHOP_SITE, WORKSHOP_NAME) if c not in workshops.columns]
    if missing:
        raise ValueError(f"workshop dictionary lacks join columns {missing}")


def attribute_lookup(rules: DataFrame, attributes: DataFrame, name_col: str = "b__business_attribute",
                     alias: str = "z") -> DataFrame:
    """Rules left-joined to the business attributes whose name matches the
    rule's attribute ignoring case and accents (not spaces)."""
    zp = prefixed(attributes, alias, attributes.columns)
    mapping = collated_mapping(rules.select(name_col), zp, [(name_col, f"{alias}__{ATTRIBUTE_NAME}")])
    mapping = mapping.withColumnRenamed(name_col, f"{alias}__key")
    # The mapping has one row per distinct matching name: adaptive execution
    # broadcasts it when its measured size is under the broadcast threshold.
    return plain_left_join(rules, mapping, [(name_col, f"{alias}__key")]).drop(f"{alias}__key")


def workshop_lookup(equipment: DataFrame, workshops: DataFrame, site_col: str = "f__base_name",
                    workshop_col: str = "f__workshop", alias: str = "y") -> DataFrame:
    """Equipment left-joined to the workshop codes whose (site name, workshop
    name) match its (base_name, workshop) ignoring case and accents."""
    check_workshop_dictionary(workshops)
    yp = prefixed(workshops, alias, workshops.columns)
    mapping = collated_mapping(equipment.select(site_col, workshop_col), yp,
                               [(site_col, f"{alias}__{WORKSHOP_SITE}"),
                                (workshop_col, f"{alias}__{WORKSHOP_NAME}")])
    mapping = (mapping.withColumnRenamed(site_col, f"{alias}__k0")
               .withColumnRenamed(workshop_col, f"{alias}__k1"))
    return plain_left_join(equipment, mapping,
                           [(site_col, f"{alias}__k0"), (workshop_col, f"{alias}__k1")]) \
        .drop(f"{alias}__k0", f"{alias}__k1")


def service_lookup(rules: DataFrame, services: DataFrame, interfaces: DataFrame,
                   e_cols: Iterable[str], d_cols: Iterable[str]) -> DataFrame:
    """Rules with one row per service (disabled kept) and its interface.

    Services are joined to their interfaces first. Interfaces are a short
    per-site list, so adaptive execution turns that join into a broadcast
    once it has measured the interface side.
    """
    ep = prefixed(services, "e", set(e_cols) | {"site_id", "agg_relation_id", "interface_id"})
    dp = prefixed(interfaces, "d", set(d_cols) | {"site_id", "id"})
    ed = plain_left_join(ep, dp,
                         [("e__site_id", "d__site_id"), ("e__interface_id", "d__id")])
    return plain_left_join(rules, ed, [("b__site_id", "e__site_id"), ("b__id", "e__agg_relation_id")])


def point_side(points: DataFrame, sources: DataFrame, equipment: DataFrame, workshops: DataFrame | None,
               spec: LedgerSpec, threshold: int, shared: Mapping[str, tuple] | None = None) -> DataFrame:
    """Each point with its data source, equipment and (optionally) workshop code.

    ``shared`` has, for the points (a) and the equipment (f), what
    :func:`siteledger.operators.codes.encode` takes to put codes for texts.
    """
    a = prefixed(points, "a", spec.needed("a") | {"id", "site_id", "device_id", "equipment_id"})
    g = prefixed(sources, "g", spec.needed("g") | {"id", "site_id"})
    f = prefixed(equipment, "f", spec.needed("f") | {"id", "site_id", "base_name", "workshop"})
    if workshops is not None:
        f = workshop_lookup(f, workshops)
    if shared:
        a, f = (encode(side, *shared[alias]) if alias in shared else side for alias, side in (("a", a), ("f", f)))
    p = spread_left_join(a, g, [("a__site_id", "g__site_id"), ("a__device_id", "g__id")],
                         hot=hot_keys(points, ["site_id", "device_id"], threshold), spread_by=POINT_ID)
    return spread_left_join(p, f, [("a__site_id", "f__site_id"), ("a__equipment_id", "f__id")],
                            hot=hot_keys(points, ["site_id", "equipment_id"], threshold), spread_by=POINT_ID)


def rule_side(rules: DataFrame, attributes: DataFrame, services: DataFrame, interfaces: DataFrame,
              spec: LedgerSpec) -> DataFrame:
    """Each rule with its business attribute and one row per service and interface."""
    b = prefixed(rules, "b", spec.needed("b") | {"id", "site_id", "business_attribute"})
    b = attribute_lookup(b, attributes)
    return service_lookup(b, services, interfaces, spec.needed("e"), spec.needed("d"))


def calc_ledger_joined(links: DataFrame, points: DataFrame, sources: DataFrame, rules: DataFrame,
                       attributes: DataFrame, equipment: DataFrame, workshops: DataFrame,
                       services: DataFrame, interfaces: DataFrame, spec: LedgerSpec = CALC_LEDGER_SPEC,
                       threshold: int | None = None) -> DataFrame:
    """The calculation ledger's joined rows before projection (columns named
    ``<alias>__<column>``), for the ledger itself and for match statistics."""
    spec.validate({"a": points, "b": rules, "c": links, "d": interfaces, "e": services,
                   "f": equipment, "g": sources, "y": workshops, "z": attributes})
    check_workshop_dictionary(workshops)
    threshold = threshold or hot_key_rows(links.sparkSession)
    c = prefixed(links, "c", spec.needed("c") | {"site_id", "tag_id", "aggregation_relation_id"})
    shared = {}
    for alias, table in (("a", points), ("f", equipment)):
        columns = text_columns_of(table, [x for x in SHARED_TEXTS[alias] if x in spec.needed(alias)])
        if columns:
            shared[alias] = ([f"{alias}__{x}" for x in columns], frequent_texts(table, columns), f"{alias}__codes")
    points_full = point_side(points, sources, equipment, workshops, spec, threshold, shared)
    rules_full = rule_side(rules, attributes, services, interfaces, spec)
    ledger = spread_left_join(c, points_full, [("c__site_id", "a__site_id"), ("c__tag_id", "a__id")],
                              hot=hot_keys(links, ["site_id", "tag_id"], threshold), spread_by=c.columns)
    ledger = spread_left_join(ledger, rules_full,
                              [("c__site_id", "b__site_id"), ("c__aggregation_relation_id", "b__id")],
                              hot=hot_keys(links, ["site_id", "aggregation_relation_id"], threshold),
                              spread_by=c.columns)
    for coded in shared.values():
        ledger = decode(ledger, *coded)
    return ledger


def calc_ledger(links: DataFrame, points: DataFrame, sources: DataFrame, rules: DataFrame,
                attributes: DataFrame, equipment: DataFrame, workshops: DataFrame,
                services: DataFrame, interfaces: DataFrame, spec: LedgerSpec = CALC_LEDGER_SPEC,
                threshold: int | None = None, lead: Sequence[str] = ("c__site_id AS site_id",)) -> DataFrame:
    """The calculation ledger of every site: ``site_id`` and the spec's text columns.

    ``lead`` can name other joined columns to put in front of the text columns.

    One row per link and combination of matches; links whose point or rule is
    missing keep NULLs; points and rules without a link are absent.
    """
    joined = calc_ledger_joined(links, points, sources, rules, attributes, equipment, workshops,
                                services, interfaces, spec, threshold)
    return _text_select(joined, spec, lead)


# Which joined column is non-NULL exactly when each lookup matched (ids are
# never NULL in the looked-up tables; the workshop code is always filled).
LOOKUP_MATCHED = (
    ("with_point", "a__id"),
    ("with_source", "g__id"),
    ("with_rule", "b__id"),
    ("with_attribute", "z__id"),
    ("with_equipment", "f__id"),
    ("with_workshop_code", "y__workshop_code"),
    ("with_service", "e__agg_relation_id"),
    ("with_interface", "d__id"),
)


def join_match_rates(sites: DataFrame, joined: DataFrame) -> DataFrame:
    """Per site: ledger rows and how many found each of the eight lookups."""
    counts = joined.groupBy(F.col("c__site_id").alias("site_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(src)).alias(name) for name, src in LOOKUP_MATCHED])
    names = ["rows"] + [n for n, _ in LOOKUP_MATCHED]
    return (sites.select("site_id").distinct().join(counts, "site_id", "left")
            .select("site_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names]))


def link_rule_point(links: DataFrame, rules: DataFrame, points: DataFrame,
                    spec: LedgerSpec = LINK_RULE_POINT_SPEC, threshold: int | None = None) -> DataFrame:
    """Links with their rule and point, projected by a narrow spec."""
    spec.validate({"a": points, "b": rules, "c": links})
    threshold = threshold or hot_key_rows(links.sparkSession)
    c = prefixed(links, "c", spec.needed("c") | {"site_id", "tag_id", "aggregation_relation_id"})
    b = prefixed(rules, "b", spec.needed("b") | {"id", "site_id"})
    a = prefixed(points, "a", spec.needed("a") | {"id", "site_id"})
    out = spread_left_join(c, b, [("c__site_id", "b__site_id"), ("c__aggregation_relation_id", "b__id")],
                           hot=hot_keys(links, ["site_id", "aggregation_relation_id"], threshold),
                           spread_by=c.columns)
    out = spread_left_join(out, a, [("c__site_id", "a__site_id"), ("c__tag_id", "a__id")],
                           hot=hot_keys(links, ["site_id", "tag_id"], threshold), spread_by=c.columns)
    return _text_select(out, spec, ["c__site_id AS site_id"])


# Point columns shared by both point ledgers, and the equipment columns.
POINT_COLUMNS = ("tag_name", "tag_code", "tag_desc", "ori_tag_name", "equipment_id",
                 "general_attribute", "business_attribute", "classification", "verify_status")
EQUIPMENT_COLUMNS = ("equipment_name", "equipment_code", "base_name", "workshop", "workshop_section",
                     "production_processes", "equipment_type", "equipment_sub_type",
                     "equipment_attribute")


def _points_joined(points: DataFrame, equipment: DataFrame, sources: DataFrame, threshold: int | None,
                   null_safe: bool) -> DataFrame:
    """Points left-joined to their equipment and data source at the same site."""
    threshold = threshold or hot_key_rows(points.sparkSession)
    a = prefixed(points, "a", {"id", "site_id", "device_id", *POINT_COLUMNS})
    f = prefixed(equipment, "f", {"id", "site_id", *EQUIPMENT_COLUMNS})
    g = prefixed(sources, "g", {"id", "site_id", "device_name"})
    p = spread_left_join(a, f, [("a__site_id", "f__site_id"), ("a__equipment_id", "f__id")],
                         hot=hot_keys(points, ["site_id", "equipment_id"], threshold, null_safe),
                         spread_by=POINT_ID, null_safe=null_safe)
    return spread_left_join(p, g, [("a__site_id", "g__site_id"), ("a__device_id", "g__id")],
                            hot=hot_keys(points, ["site_id", "device_id"], threshold, null_safe),
                            spread_by=POINT_ID, null_safe=null_safe)


def point_ledger(points: DataFrame, equipment: DataFrame, sources: DataFrame,
                 threshold: int | None = None) -> DataFrame:
    """Every point with its matched equipment and data source, as text.

    ``device_id`` is the matched equipment's id; ``source_id`` and
    ``source_device_name`` come from the matched data source.
    """
    p = _points_joined(points, equipment, sources, threshold, null_safe=False)
    return text_columns(p, [("a__id", "point_id"), *[(f"a__{c}", c) for c in POINT_COLUMNS],
                            ("f__id", "device_id"), *[(f"f__{c}", c) for c in EQUIPMENT_COLUMNS],
                            ("g__id", "source_id"), ("g__device_name", "source_device_name")],
                        ["a__site_id AS site_id"])


def point_ledger_export(points: DataFrame, equipment: DataFrame, sources: DataFrame,
                        threshold: int | None = None) -> DataFrame:
    """The exported point ledger: the point ledger's join with NULL keys
    matching each other, ``device_id`` the point's own data-source key, and
    the right-side ids dropped (21 columns after ``site_id``)."""
    p = _points_joined(points, equipment, sources, threshold, null_safe=True)
    return text_columns(p, [("a__id", "point_id"), *[(f"a__{c}", c) for c in POINT_COLUMNS],
                            ("a__device_id", "device_id"), *[(f"f__{c}", c) for c in EQUIPMENT_COLUMNS],
                            ("g__device_name", "source_device_name")],
                        ["a__site_id AS site_id"])


def present_columns(df: DataFrame, renames: Mapping[str, str], order: Sequence[str]) -> DataFrame:
    """Lenient projection: rename columns, then keep the ordered headings that
    exist, in list order. When several columns rename to one heading, the
    first of them is kept; headings no column produces are skipped."""
    chosen: dict[str, str] = {}
    for column in df.columns:
        heading = renames.get(column, column)
        chosen.setdefault(heading, column)
    return df.selectExpr(*[f"{quote(chosen[h])} AS {quote(h)}" for h in order if h in chosen])


def tag_source(df: DataFrame, sites: DataFrame, column: str, first: bool,
               value: str = "site_name") -> DataFrame:
    """Add the site's name (or another ``sites`` column) as the first or last
    column. Fails if ``df`` already has a column of that name."""
    if column in df.columns:
        raise ValueError(f"table already has a column named {column!r}")
    names = sites.select(F.col("site_id").alias("_sid"), F.col(value).alias("_tag"))
    # The site list is small configuration; it is broadcast after a row-count check.
    j = df.join(bounded_broadcast(names), df["site_id"] == names["_sid"], "left")
    tag = F.col("_tag").alias(column)
    cols = [F.col(f"`{c}`") for c in df.columns]
    return j.select(tag, *cols) if first else j.select(*cols, tag)


# The consolidated equipment ledger's columns, in order.
EQUIPMENT_LEDGER_COLUMNS = ("id",) + EQUIPMENT_COLUMNS + ("asset_tag",)


def equipment_ledger(site_tables: Sequence[DataFrame] | DataFrame,
                     columns: Sequence[str] = EQUIPMENT_LEDGER_COLUMNS) -> DataFrame:
    """Every site's equipment rows in one table, as text, without a site column.

    Accepts one table holding all sites or a list of per-site tables, which
    are united by column name; a column a site lacks is NULL for its rows.
    """
    from siteledger.functions.text import stringify

    tables = [site_tables] if isinstance(site_tables, DataFrame) else list(site_tables)
    texts = [stringify(t) for t in tables]
    union = texts[0]
    for t in texts[1:]:
        union = union.unionByName(t, allowMissingColumns=True)
    return union.select(*[F.col(c) if c in union.columns else F.lit(None).cast("string").alias(c)
                          for c in columns])
