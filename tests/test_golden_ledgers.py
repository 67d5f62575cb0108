"""Ledger edge cases on small made-up site tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from siteledger.operators import ledgers as L

POINTS = ("id bigint, site_id int, tag_name string, tag_code string, tag_desc string, ori_tag_name string, "
          "equipment_id bigint, device_id bigint, general_attribute string, business_attribute string, "
          "classification string, verify_status string")
EQUIPMENT = ("id bigint, site_id int, equipment_name string, equipment_code string, base_name string, "
             "workshop string, workshop_section string, production_processes string, equipment_type string, "
             "equipment_sub_type string, equipment_attribute string, asset_tag string")
SOURCES = "id bigint, site_id int, device_name string"
RULES = ("id bigint, site_id int, aggregation_name string, aggregation_code string, business_code string, "
         "application_agency string, business_attribute string, aggregation_dimension string, "
         "datasource_num int, equipment_num int, tag_num int, description string, creator string, "
         "updater string, create_time timestamp, update_time timestamp")
LINKS = ("aggregation_relation_id bigint, tag_id bigint, site_id int, business_info1 string, "
         "business_info2 string, business_info3 string")
SERVICES = ("agg_relation_id bigint, interface_id bigint, site_id int, service_name string, "
            "service_code string, is_enable int, statistics_type string, statistics_mode string")
INTERFACES = ("id bigint, site_id int, interface_name string, interface_code string, interface_type string, "
              "interface_url string, service_type string, interface_topic string")


def _point(pid, site, equipment_id, device_id=None):
    return (pid, site, f"t{pid}", None, None, None, equipment_id, device_id, None, None, None, None)


def _equipment(eid, site, base="Aldmere", workshop="Welding"):
    return (eid, site, f"e{eid}@{site}", None, base, workshop, None, None, None, None, None, None)


def _tables(spark):
    # Made-up site tables: ids 1 and 2 exist at two sites; point 3 has no
    # equipment; equipment id NULL exists at site 1.
    points = spark.createDataFrame([_point(1, 1, 1), _point(1, 2, 1), _point(3, 1, None)], POINTS)
    equipment = spark.createDataFrame([_equipment(1, 1), _equipment(1, 2, "Brisfold"),
                                       _equipment(None, 1)], EQUIPMENT)
    sources = spark.createDataFrame([(7, 1, "gw")], SOURCES)
    return points, equipment, sources


def test_ids_match_only_at_their_own_site(spark):
    points, equipment, sources = _tables(spark)
    got = {(r.site_id, r.point_id): r.equipment_name for r in
           L.point_ledger(points, equipment, sources).collect()}
    assert got == {(1, "1"): "e1@1", (2, "1"): "e1@2", (1, "3"): None}


def test_null_keys_match_only_in_the_exported_ledger(spark):
    points, equipment, sources = _tables(spark)
    stored = {r.point_id: r.equipment_name for r in L.point_ledger(points, equipment, sources)
              .where(F.col("site_id") == 1).collect()}
    exported = {r.point_id: r.equipment_name for r in L.point_ledger_export(points, equipment, sources)
                .where(F.col("site_id") == 1).collect()}
    assert stored["3"] is None
    assert exported["3"] == "eNone@1"


def test_links_to_missing_rules_get_no_services(spark):
    points, equipment, sources = _tables(spark)
    rules = spark.createDataFrame([(10, 1, "R10", None, None, None, "Électricity", None, None, None, None,
                                    None, None, None, None, None)], RULES)
    links = spark.createDataFrame([(10, 1, 1, None, None, None), (99, 1, 1, None, None, None)], LINKS)
    services = spark.createDataFrame([(10, 5, 1, "s1", "S1", 1, None, None), (10, 6, 1, "s2", "S2", 0, None, None),
                                      (99, 5, 1, "orphan", "S9", 1, None, None)], SERVICES)
    interfaces = spark.createDataFrame([(5, 1, "i5", "I5", None, None, None, None)], INTERFACES)
    workshops = spark.createDataFrame([("aldmere", "welding", "W1"), ("ALDMERE", "WELDING", "W2")],
                                      "base_name string, workshop_name string, workshop_code string")
    attributes = spark.createDataFrame([(101, "electricity")], "id int, name string")
    ledger = L.calc_ledger(links, points, sources, rules, attributes, equipment, workshops, services, interfaces)
    rows = [(r.aggregation_name, r.service_code, r.interface_code, r.workshop_code, r.business_attribute_id)
            for r in ledger.collect()]
    # Link to rule 10: two services x two workshop codes; link to the missing rule 99: one row.
    assert sorted(rows, key=str) == sorted([
        ("R10", "S1", "I5", "W1", "101"), ("R10", "S1", "I5", "W2", "101"),
        ("R10", "S2", None, "W1", "101"), ("R10", "S2", None, "W2", "101"),
        (None, None, None, "W1", None), (None, None, None, "W2", None)], key=str)


def test_present_columns_skips_absent_and_keeps_first(spark):
    df = spark.createDataFrame([(1, "a", "b")], "x int, y string, z string")
    out = L.present_columns(df, {"y": "Name", "z": "Name"}, ["x", "missing", "Name"])
    assert out.columns == ["x", "Name"] and out.first()["Name"] == "a"


def test_tag_source_adds_site_name_and_refuses_collisions(spark):
    df = spark.createDataFrame([(1, "a"), (9, "b")], "site_id int, v string")
    sites = spark.createDataFrame([(1, "Aldmere")], "site_id int, site_name string")
    first = L.tag_source(df, sites, "site", first=True)
    assert first.columns == ["site", "site_id", "v"]
    assert sorted((r.site_id, r.site) for r in first.collect()) == [(1, "Aldmere"), (9, None)]
    assert L.tag_source(df, sites, "record", first=False).columns == ["site_id", "v", "record"]
    import pytest

    with pytest.raises(ValueError):
        L.tag_source(df, sites, "v", first=True)
