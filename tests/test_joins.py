"""Site-scoped lookups: salted joins equal plain joins; collated name matching."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from siteledger.operators.joins import collated_mapping, spread_left_join
from siteledger.operators.ledgers import attribute_lookup, prefixed


def _links(spark):
    # Made-up links: rule 1 at site 1 is hot, some links have NULL points,
    # and the same ids repeat at another site.
    rows = [(1, 1, i % 7 if i % 5 else None, f"x{i}") for i in range(300)]
    rows += [(2, 1, 3, "y"), (2, 2, None, "z"), (1, 9, 4, "w"), (1, 9, 4, "w")]
    return spark.createDataFrame(rows, "site_id int, rule_id bigint, tag_id bigint, info string")


def _points(spark):
    rows = [(1, t, f"p{t}") for t in range(7)] + [(1, 3, "p3-again"), (2, 3, "other-site"), (1, None, "nil")]
    return spark.createDataFrame(rows, "p_site int, p_id bigint, p_name string")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _brute(links, points, null_safe):
    out = Counter()
    for l in links:
        hits = [p for p in points if p[0] == l[0] and
                ((p[1] == l[2]) if not null_safe else (p[1] == l[2] or (p[1] is None and l[2] is None)))
                and (null_safe or (p[1] is not None and l[2] is not None))]
        for p in hits or [(None, None, None)]:
            out[tuple(l) + tuple(p)] += 1
    return out


def test_salted_join_equals_brute_force(spark):
    links, points = _links(spark), _points(spark)
    pairs = [("site_id", "p_site"), ("tag_id", "p_id")]
    for null_safe in (False, True):
        joined = spread_left_join(links, points, pairs, threshold=10, null_safe=null_safe)
        assert _bag(joined.select(*links.columns, *points.columns)) == \
            _brute(links.collect(), points.collect(), null_safe)


def test_hot_keys_are_split_over_salts(spark):
    links, points = _links(spark), _points(spark)
    rules = spark.createDataFrame([(1, 1, "r1"), (1, 9, "r9"), (2, 1, "r1b")], "r_site int, r_id bigint, r_name string")
    joined = spread_left_join(links, rules, [("site_id", "r_site"), ("rule_id", "r_id")], threshold=20)
    assert joined.count() == links.count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def sorts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_joined_rows_come_in_order_of_their_site(spark):
    # Stored by site, they would otherwise be sorted again with all their columns.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spread_left_join(_links(spark), _points(spark), [("site_id", "p_site"), ("tag_id", "p_id")], threshold=10)
        assert 0 < sorts(joined) == sorts(joined.sortWithinPartitions("site_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_collated_lookup_ignores_case_and_accents_not_spaces(spark):
    rules = spark.createDataFrame(
        [(1, 1, "Énergie"), (1, 2, "ENERGIE"), (1, 3, " energie"), (1, 4, "energie "), (1, 5, None)],
        "site_id int, id bigint, business_attribute string")
    attrs = spark.createDataFrame([(10, "energie"), (11, "energie ")], "id int, name string")
    b = prefixed(rules, "b", rules.columns)
    got = {r["b__id"]: r["z__id"] for r in attribute_lookup(b, attrs).collect()}
    assert got == {1: 10, 2: 10, 3: None, 4: 11, 5: None}


def test_collated_mapping_keeps_every_dictionary_match(spark):
    names = spark.createDataFrame([("aldmere", "Welding"), ("ALDMERE", "welding")], "s string, w string")
    dic = spark.createDataFrame([("Aldmere", "welding", "W1"), ("aldmere", "WELDING", "W2")],
                                "ds string, dw string, code string")
    got = collated_mapping(names, dic, [("s", "ds"), ("w", "dw")])
    assert got.count() == 4
    assert set(r.code for r in got.where(F.col("s") == "ALDMERE").collect()) == {"W1", "W2"}
