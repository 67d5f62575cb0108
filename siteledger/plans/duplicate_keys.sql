-- Record keys repeated within a snapshot, with row and distinct-row counts.
SELECT snapshot_name, coalesce(base_name, '未知') AS base_name,
       coalesce(aggregation_name, '未知') AS aggregation_name, coalesce(tag_id, '未知') AS tag_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT struct_pack(snapshot_name := snapshot_name, exported_at := exported_at, base_name := base_name, aggregation_name := aggregation_name, business_attribute_b := business_attribute_b, aggregation_dimension := aggregation_dimension, business_code := business_code, description := description, business_info1 := business_info1, business_info2 := business_info2, business_info3 := business_info3, workshop_section := workshop_section, equipment_name := equipment_name, equipment_sub_type := equipment_sub_type, business_attribute_id := business_attribute_id, tag_name := tag_name, device_name := device_name, tag_code := tag_code, tag_id := tag_id, equipment_id := equipment_id, workshop := workshop, workshop_code := workshop_code, equipment_code := equipment_code, verify_status := verify_status, general_attribute := general_attribute, business_attribute_a := business_attribute_a, classification := classification, equipment_type := equipment_type, equipment_attribute := equipment_attribute, service_name := service_name, service_code := service_code, is_enable := is_enable, statistics_type := statistics_type, statistics_mode := statistics_mode, interface_name := interface_name, interface_code := interface_code, interface_type := interface_type, interface_url := interface_url, service_type := service_type, interface_topic := interface_topic, aggregation_code := aggregation_code, application_agency := application_agency, datasource_num := datasource_num, equipment_num := equipment_num, tag_num := tag_num, production_processes := production_processes, creator := creator, updater := updater, create_time := create_time, update_time := update_time, record_source := record_source)) AS BIGINT) AS distinct_rows
FROM ledger_snapshots
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
