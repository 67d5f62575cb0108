"""Approximate profiles stay within their stated error of exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from siteledger.operators import audit as A


def test_column_profile_within_five_percent(spark, odd_dir, duck_odd):
    points = spark.read.parquet(os.path.join(odd_dir, "tag_points.parquet"))
    got = {(r.site_id, r.column_name): r for r in A.approx_column_profile(points).collect()}
    cols = [c for c in points.columns if c != "site_id"]
    for c in cols:
        exact = duck_odd.sql(
            f"SELECT site_id, count(*), count(*) FILTER (WHERE {c} IS NULL), "
            f"count(DISTINCT CAST({c} AS VARCHAR)), coalesce(max(length(CAST({c} AS VARCHAR))), 0) "
            f"FROM tag_points GROUP BY site_id").fetchall()
        for site, rows, nulls, distinct, longest in exact:
            r = got[(site, c)]
            assert (r.rows, r.nulls, r.max_length) == (rows, nulls, longest)
            assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct


def test_link_stats_quantile_ranks(spark, odd_dir, duck_odd):
    links = spark.read.parquet(os.path.join(odd_dir, "rule_tags.parquet"))
    got = {r.site_id: r for r in A.approx_link_stats(links).collect()}
    per_rule = duck_odd.sql(
        "SELECT site_id, count(*) AS n FROM rule_tags GROUP BY site_id, aggregation_relation_id").fetchall()
    by_site = {}
    for site, n in per_rule:
        by_site.setdefault(site, []).append(n)
    tags = dict(duck_odd.sql("SELECT site_id, count(DISTINCT tag_id) FROM rule_tags GROUP BY site_id").fetchall())
    for site, counts in by_site.items():
        r = got[site]
        counts.sort()
        assert r.rules == len(counts)
        assert abs(r.distinct_tags_estimate - tags[site]) <= 0.05 * tags[site]
        for q, value in ((0.5, r.median_links), (0.99, r.p99_links)):
            target = q * len(counts)
            below = sum(1 for x in counts if x < value)
            at_most = sum(1 for x in counts if x <= value)
            # Some rank of the returned value lies within 1% of the rule count of the exact rank.
            assert below - 0.01 * len(counts) - 1 <= target <= at_most + 0.01 * len(counts) + 1
