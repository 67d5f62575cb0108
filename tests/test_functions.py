"""Column functions: text forms, names, types, snapshot times and keys."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteledger.functions import snapshots as SF
from siteledger.functions.keys import collapsed, fill_keys
from siteledger.functions.text import (
    MISSING_TOKENS,
    canonical_number,
    clean_name,
    conform_types,
    normalize_cell,
    sanitized_names,
    spark_type_for,
    stringify,
)


def test_stringify_forms(spark):
    schema = ("i int, b bigint, f boolean, t timestamp_ntz, d decimal(12,4), s string, n int")
    rows = [(7, 10000000000, True, dt.datetime(2024, 1, 2, 3, 4, 5), decimal.Decimal("1.5000"), "", None),
            (-1, 0, False, dt.datetime(2024, 1, 2, 3, 4, 5, 120000), None, " a ", None)]
    out = [tuple(r) for r in stringify(spark.createDataFrame(rows, schema)).collect()]
    assert out == [("7", "10000000000", "1", "2024-01-02 03:04:05", "1.5000", "", None),
                   ("-1", "0", "0", "2024-01-02 03:04:05.120000", None, " a ", None)]


def test_clean_names():
    assert clean_name("能耗 (kWh)") == "能耗kWh"
    assert clean_name("a-b_c") == "ab_c"
    assert clean_name("聚合分类(能介)ID") == "聚合分类能介ID"
    assert sanitized_names(["id", "name", "x"], {"id": "业务属性ID", "name": "业务属性名称"}) == \
        ["业务属性ID", "业务属性名称", "x"]
    with pytest.raises(ValueError):
        sanitized_names(["()"])
    with pytest.raises(ValueError):
        sanitized_names(["a-b", "ab"])


def test_upstream_type_names():
    assert spark_type_for("INTEGER") == T.IntegerType()
    assert spark_type_for("int4") == T.IntegerType()
    assert spark_type_for("numeric(12,4)") == T.DecimalType(12, 4)
    assert spark_type_for("NUMERIC") == T.DecimalType(10, 2)
    assert spark_type_for("VARCHAR(40)") == T.StringType()
    assert spark_type_for("timestamp without time zone") == T.TimestampNTZType()
    assert spark_type_for("jsonb") == T.StringType()
    assert spark_type_for("tsvector") == T.StringType()


def test_conform_types_bad_text_is_null(spark):
    df = spark.createDataFrame([("12", "x", "1"), ("1x", "2026-01-01 00:00:00", "yes")], "a string, b string, c string")
    out = conform_types(df, {"a": "int", "b": "timestamp", "c": "boolean"}).collect()
    assert out[0]["a"] == 12 and out[0]["b"] is None and out[0]["c"] is True
    assert out[1]["a"] is None and out[1]["b"] == dt.datetime(2026, 1, 1)


def test_canonical_numbers_and_tokens(spark):
    values = ["007", "1.50", "2.0", "-0.0", "+5", ".5", "12a", " 7", "abc", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(canonical_number(F.col("v"))).collect()]
    assert got == ["7", "1.5", "2", "0", "5", "0.5", "12a", " 7", "abc", "0"]
    tokens = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [("Na",)], "v string")
    got = [r[0] for r in tokens.select(normalize_cell("v")).collect()]
    assert got == [None] * len(MISSING_TOKENS) + ["Na"]
    plain = [r[0] for r in df.select(normalize_cell("v", spreadsheet=False)).collect()]
    assert plain == values


def test_snapshot_name_times(spark):
    names = ["calc_ledger_20261130180516", "calc_ledger_20261131084000", "calc_ledger_final",
             "calc_ledger_2026113018051", "other_20261130180516", "calc_ledger_202611301805160"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(SF.name_time(F.col("n"))).collect()]
    assert got == [dt.datetime(2026, 11, 30, 18, 5, 16), None, None, None, None, None]
    back = df.select(SF.format_name(SF.name_time(F.col("n")))).first()[0]
    assert back == names[0]


def test_baseline_target(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 5),)], "t timestamp_ntz")
    assert df.select(SF.baseline_target(F.col("t"))).first()[0] == dt.datetime(2026, 2, 28, 8, 40)
    assert df.select(SF.baseline_target(F.col("t"), 9, 5)).first()[0] == dt.datetime(2026, 2, 28, 9, 5)


def test_site_labels(spark):
    df = spark.createDataFrame([(10, "Juniper Ridge Very Long Site Name Here")], "i int, n string")
    r = df.select(SF.table_label(F.col("i"), F.col("n")).alias("t"),
                  SF.sheet_label(F.col("i"), F.col("n")).alias("s")).first()
    assert r.t == "calc_ledger_10_Juniper Ridge Very Long Site Name Here"
    assert r.s == "10_Juniper Ridge Very Long Site"[:31]
    assert len(r.s) == 31


def test_fill_keys_and_collapse(spark):
    df = spark.createDataFrame([(None, "r", "1", "a"), ("未知", "r", "1", None), ("x", "r", "2", "b")],
                               "base_name string, aggregation_name string, tag_id string, v string")
    filled = fill_keys(df)
    groups = {tuple(r[:3]): r[3] for r in
              filled.groupBy("base_name", "aggregation_name", "tag_id").agg(collapsed("v")).collect()}
    assert groups[("未知", "r", "1")] == '[null,"a"]'
    assert groups[("x", "r", "2")] == "b"
    with pytest.raises(ValueError):
        fill_keys(df.drop("tag_id"))
