"""Every job that has reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from siteledger.plans import audit, changelog, ledgers, lookups, refresh, reference_sql, reference_sql_names
from siteledger.streaming import changelog as stream, edit_bursts
from tests.oracle import assert_same_bag

JOBS = {}
for module in (audit, changelog, ledgers, lookups, refresh, stream, edit_bursts):
    for name in reference_sql_names():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            JOBS[name] = fn


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same_bag(JOBS[name](spark, odd_dir), duck_odd, reference_sql(name))
