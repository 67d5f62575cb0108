"""Field sets against a plain version that looks at all subsets. Change sets are made up for the test."""

from __future__ import annotations

import itertools
import random

from siteledger.operators.field_sets import field_sets


def test_field_sets(spark):
    rng = random.Random(1)
    names = ["updater", "a", "B", "é", "time"]
    given = [rng.sample(names, rng.randint(1, 5)) for _ in range(60)] + [["updater", "time"]] * 30 + [["rare", "a"]]
    want = set()
    for n in range(2, 6):
        for own in itertools.combinations(sorted([*names, "rare"]), n):
            within = [set(g) for g in given if set(own) <= set(g)]
            if len(within) >= 0.05 * len(given) and set.intersection(*within) == set(own):
                most = max(sum(f in g for g in given) for f in own)
                want.add((own, len(within), len(within) / len(given), len(within) / most))
    frame = spark.createDataFrame([(g,) for g in given], "changed array<string>").repartition(5)
    assert {(tuple(r.fields), *r[1:]) for r in field_sets(frame, "changed", 0.05).collect()} == want
    assert field_sets(frame.limit(0), "changed", 0.05).isEmpty()
