"""Plan shape: no Python UDFs or cartesian products; filters reach the scan."""

from __future__ import annotations


from siteledger.plans import changelog, ledgers
from siteledger.plans.refresh import scan_site_tables
from siteledger.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calc_ledger_plan_is_jvm_only(spark, tiny_dir):
    plan = _plan(ledgers.build_calc_ledger(Tables(spark, tiny_dir)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_diff_plan_is_jvm_only(spark, tiny_dir):
    plan = _plan(changelog.field_changes(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_site_scan_pushes_filter_and_prunes_columns(spark, tiny_dir):
    df = scan_site_tables(spark, tiny_dir)
    plan = _plan(df)
    assert "PushedFilters: [In(site_id" in plan or "PushedFilters: [IsNotNull(site_id), In(site_id" in plan
    assert "ReadSchema: struct<id:bigint,site_id:int,tag_name:string,equipment_id:bigint>" in plan
