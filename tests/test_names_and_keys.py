"""Hierarchies, suggestions, renamed records and record keys against plain versions. Rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict
from siteledger.operators.hierarchy import attribute_rollup, reachable
from siteledger.operators.suggestions import nearest_entries


def test_loops_and_long_paths_end(spark):
    parents = {i: i - 1 for i in range(1, 40)} | {100: 102, 101: 100, 102: 101, 103: 101, 200: 200, 300: 999, 0: None}
    frame = spark.createDataFrame(list(parents.items()), "id int, parent_id int")
    found = defaultdict(set)
    for node in parents:
        at = parents[node]
        while at in parents and at not in found[node]:
            found[node].add(at)
            at = parents[at]
    assert {tuple(r) for r in reachable(frame).collect()} == {(above, below) for below, all_ in found.items() for above in all_}


def test_attributes_of_a_loop_share_their_counts(spark):
    attributes = spark.createDataFrame([(1, "Água", 2), (2, "steam", 1), (3, "gas", 2), (4, "none", None)], "id int, name string, parent_id int")
    rules = spark.createDataFrame([(5, 1, "agua"), (5, 1, "GAS"), (5, 1, "agua"), (6, 1, "gas"), (6, 2, None)], "site_id int, id long, business_attribute string")
    links = spark.createDataFrame([(5, 7, 1), (5, 7, 1), (5, 8, 1), (6, 7, 1), (6, None, 1), (6, 9, 2)], "site_id int, tag_id long, aggregation_relation_id long")
    points = spark.createDataFrame([(5, 7), (5, 7), (6, 7), (6, 9)], "site_id int, id long")
    rows = {tuple(r) for r in attribute_rollup(attributes, rules, links, points).collect()}
    assert rows == {(1, "Água", 2, 2, 2, True), (2, "steam", 2, 2, 2, True), (3, "gas", 0, 2, 2, False), (4, "none", 0, 0, 0, False)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_no_near_entry_is_missed(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abc ") for _ in range(rng.randint(0, 9)))
    names = {(word(), None) for _ in range(150)} | {(word(), word()) for _ in range(150)}
    entries = {(word(), None) for _ in range(80)} | {(word(), word()) for _ in range(80)} | {("ÁBÇ", None)}
    schema = "value1 string, value2 string"
    plain = lambda text: (text or "").lower().translate(str.maketrans("áç", "ac"))
    for most in (1, 2):
        want = set()
        for name in names:
            near = [(edits(plain(name[0]), plain(e[0])) + edits(plain(name[1]), plain(e[1])), e) for e in entries if (name[1] is None) == (e[1] is None)]
            least = min(d for d, _ in near)
            want |= {(*name, *e, d) for d, e in near if d == least <= most}
        found = nearest_entries(spark.createDataFrame(list(names), schema), spark.createDataFrame(list(entries), schema), most)
        assert {tuple(r) for r in found.collect()} == want
