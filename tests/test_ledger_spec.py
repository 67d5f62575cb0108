"""Ledger spec validation and the calculation ledger's width and sources."""

from __future__ import annotations

import pytest

from siteledger.operators.ledgers import CALC_LEDGER_SPEC, Column, LedgerSpec, check_workshop_dictionary


def test_calc_ledger_spec_has_48_columns():
    assert len(CALC_LEDGER_SPEC.columns) == 48
    assert CALC_LEDGER_SPEC.names[0] == "base_name" and CALC_LEDGER_SPEC.names[-1] == "update_time"


def test_bad_specs_are_rejected():
    with pytest.raises(ValueError):
        LedgerSpec([Column("a", "q", "a", "A")])
    with pytest.raises(ValueError):
        LedgerSpec([Column("a", "b", "a", "A"), Column("a", "c", "a", "A")])
    with pytest.raises(ValueError):
        LedgerSpec([Column("a", "b", "a", "A")], width=48)


def test_spec_checks_source_columns(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError):
        CALC_LEDGER_SPEC.validate({"a": df})


def test_workshop_dictionary_needs_join_columns(spark):
    with pytest.raises(ValueError):
        check_workshop_dictionary(spark.createDataFrame([("a", "b")], "base_name string, code string"))
