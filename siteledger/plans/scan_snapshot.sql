-- The newest valid snapshot's rows of site 5, as stored.
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL)
SELECT base_name, aggregation_name, business_attribute_b, aggregation_dimension, business_code, description, business_info1, business_info2, business_info3, workshop_section, equipment_name, equipment_sub_type, business_attribute_id, tag_name, device_name, tag_code, tag_id, equipment_id, workshop, workshop_code, equipment_code, verify_status, general_attribute, business_attribute_a, classification, equipment_type, equipment_attribute, service_name, service_code, is_enable, statistics_type, statistics_mode, interface_name, interface_code, interface_type, interface_url, service_type, interface_topic, aggregation_code, application_agency, datasource_num, equipment_num, tag_num, production_processes, creator, updater, create_time, update_time, record_source
FROM ledger_snapshots
WHERE snapshot_name = (SELECT snapshot_name FROM v ORDER BY snapshot_time DESC, snapshot_name DESC LIMIT 1)
  AND starts_with(record_source, '5_')
