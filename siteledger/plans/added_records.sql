-- Rows of the newer snapshot of the daily pair whose record key the older one lacks.
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL),
newest AS (
    SELECT snapshot_name AS new_snapshot, snapshot_time AS new_time,
           CAST(CAST(snapshot_time AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL '8 hours 40 minutes' AS target_time
    FROM v ORDER BY snapshot_time DESC, snapshot_name DESC LIMIT 1),
pair AS (
    SELECT n.new_snapshot, n.new_time, n.target_time, v.snapshot_name AS old_snapshot, v.snapshot_time AS old_time
    FROM newest n JOIN v ON v.snapshot_name <> n.new_snapshot
    ORDER BY abs(epoch_us(v.snapshot_time) - epoch_us(n.target_time)), v.snapshot_time DESC LIMIT 1),
side_rows AS (
    SELECT s.*, CASE WHEN s.snapshot_name = p.new_snapshot THEN 'new' ELSE 'old' END AS side,
           coalesce(s.base_name, '未知') AS k1, coalesce(s.aggregation_name, '未知') AS k2,
           coalesce(s.tag_id, '未知') AS k3
    FROM ledger_snapshots s JOIN pair p ON s.snapshot_name IN (p.new_snapshot, p.old_snapshot)),
long AS (
    SELECT * FROM (SELECT side, k1, k2, k3, business_attribute_b, aggregation_dimension, business_code, description, business_info1, business_info2, business_info3, workshop_section, equipment_name, equipment_sub_type, business_attribute_id, tag_name, device_name, tag_code, equipment_id, workshop, workshop_code, equipment_code, verify_status, general_attribute, business_attribute_a, classification, equipment_type, equipment_attribute, service_name, service_code, is_enable, statistics_type, statistics_mode, interface_name, interface_code, interface_type, interface_url, service_type, interface_topic, aggregation_code, application_agency, datasource_num, equipment_num, tag_num, production_processes, creator, updater, create_time, update_time, record_source FROM side_rows)
    UNPIVOT INCLUDE NULLS (val FOR field IN (business_attribute_b, aggregation_dimension, business_code, description, business_info1, business_info2, business_info3, workshop_section, equipment_name, equipment_sub_type, business_attribute_id, tag_name, device_name, tag_code, equipment_id, workshop, workshop_code, equipment_code, verify_status, general_attribute, business_attribute_a, classification, equipment_type, equipment_attribute, service_name, service_code, is_enable, statistics_type, statistics_mode, interface_name, interface_code, interface_type, interface_url, service_type, interface_topic, aggregation_code, application_agency, datasource_num, equipment_num, tag_num, production_processes, creator, updater, create_time, update_time, record_source))),
coll AS (
    SELECT side, k1, k2, k3, field,
           CASE WHEN count(DISTINCT val) + max(CASE WHEN val IS NULL THEN 1 ELSE 0 END) <= 1 THEN max(val)
                ELSE to_json(CASE WHEN bool_or(val IS NULL)
                                  THEN list_prepend(NULL::VARCHAR, list_sort(list_distinct(list(val))))
                                  ELSE list_sort(list_distinct(list(val))) END)::VARCHAR END AS v
    FROM long GROUP BY side, k1, k2, k3, field),
attr AS (
    SELECT k1, k2, k3,
           first(updater ORDER BY update_time DESC NULLS LAST, updater DESC NULLS LAST) AS updater,
           first(update_time ORDER BY update_time DESC NULLS LAST, updater DESC NULLS LAST) AS update_time
    FROM side_rows WHERE side = 'new' GROUP BY k1, k2, k3),
changed AS (
    SELECT n.k1, n.k2, n.k3, n.field, o.v AS old_value, n.v AS new_value, a.updater, a.update_time
    FROM coll n
    JOIN coll o ON n.side = 'new' AND o.side = 'old' AND n.k1 = o.k1 AND n.k2 = o.k2 AND n.k3 = o.k3
               AND n.field = o.field
    JOIN attr a ON a.k1 = n.k1 AND a.k2 = n.k2 AND a.k3 = n.k3
    WHERE n.v IS DISTINCT FROM o.v),
added AS (
    SELECT r.* FROM side_rows r WHERE r.side = 'new' AND NOT EXISTS (
        SELECT 1 FROM side_rows o WHERE o.side = 'old' AND o.k1 = r.k1 AND o.k2 = r.k2 AND o.k3 = r.k3)),
removed AS (
    SELECT r.* FROM side_rows r WHERE r.side = 'old' AND NOT EXISTS (
        SELECT 1 FROM side_rows n WHERE n.side = 'new' AND n.k1 = r.k1 AND n.k2 = r.k2 AND n.k3 = r.k3))
SELECT k1 AS base_name, k2 AS aggregation_name, k3 AS tag_id, aggregation_code, updater FROM added
