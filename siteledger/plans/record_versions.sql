-- Each record key's runs of unchanged content across the valid snapshots.
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL),
seq AS (
    SELECT snapshot_name, snapshot_time, row_number() OVER (ORDER BY snapshot_time, snapshot_name) AS idx,
           lead(snapshot_time) OVER (ORDER BY snapshot_time, snapshot_name) AS next_time
    FROM v),
per_snap AS (
    SELECT coalesce(l.base_name, '未知') AS k1, coalesce(l.aggregation_name, '未知') AS k2,
           coalesce(l.tag_id, '未知') AS k3, s.idx, s.snapshot_time, s.next_time,
           list_sort(list(DISTINCT struct_pack(base_name := base_name, aggregation_name := aggregation_name, business_attribute_b := business_attribute_b, aggregation_dimension := aggregation_dimension, business_code := business_code, description := description, business_info1 := business_info1, business_info2 := business_info2, business_info3 := business_info3, workshop_section := workshop_section, equipment_name := equipment_name, equipment_sub_type := equipment_sub_type, business_attribute_id := business_attribute_id, tag_name := tag_name, device_name := device_name, tag_code := tag_code, tag_id := tag_id, equipment_id := equipment_id, workshop := workshop, workshop_code := workshop_code, equipment_code := equipment_code, verify_status := verify_status, general_attribute := general_attribute, business_attribute_a := business_attribute_a, classification := classification, equipment_type := equipment_type, equipment_attribute := equipment_attribute, service_name := service_name, service_code := service_code, is_enable := is_enable, statistics_type := statistics_type, statistics_mode := statistics_mode, interface_name := interface_name, interface_code := interface_code, interface_type := interface_type, interface_url := interface_url, service_type := service_type, interface_topic := interface_topic, aggregation_code := aggregation_code, application_agency := application_agency, datasource_num := datasource_num, equipment_num := equipment_num, tag_num := tag_num, production_processes := production_processes, creator := creator, updater := updater, create_time := create_time, update_time := update_time, record_source := record_source))) AS content
    FROM ledger_snapshots l JOIN seq s ON s.snapshot_name = l.snapshot_name
    GROUP BY ALL),
marked AS (
    SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                     OR lag(content) OVER w IS DISTINCT FROM content THEN 1 ELSE 0 END AS new_run
    FROM per_snap WINDOW w AS (PARTITION BY k1, k2, k3 ORDER BY idx)),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY k1, k2, k3 ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run
    FROM marked)
SELECT k1 AS base_name, k2 AS aggregation_name, k3 AS tag_id, min(snapshot_time) AS valid_from,
       first(next_time ORDER BY idx DESC) AS valid_to, first(next_time ORDER BY idx DESC) IS NULL AS is_current
FROM runs GROUP BY k1, k2, k3, run
