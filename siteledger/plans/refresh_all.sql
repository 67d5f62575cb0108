-- Rows per site of the calculation and point ledgers, and the equipment ledger's rows.
WITH cl AS (
SELECT c.site_id,
       f.base_name,
       b.aggregation_name,
       b.business_attribute AS business_attribute_b,
       b.aggregation_dimension,
       b.business_code,
       b.description,
       c.business_info1,
       c.business_info2,
       c.business_info3,
       f.workshop_section,
       f.equipment_name,
       f.equipment_sub_type,
       CAST(z.id AS VARCHAR) AS business_attribute_id,
       a.tag_name,
       g.device_name,
       a.tag_code,
       CAST(c.tag_id AS VARCHAR) AS tag_id,
       CAST(a.equipment_id AS VARCHAR) AS equipment_id,
       f.workshop,
       y.workshop_code,
       f.equipment_code,
       a.verify_status,
       a.general_attribute,
       a.business_attribute AS business_attribute_a,
       a.classification,
       f.equipment_type,
       f.equipment_attribute,
       e.service_name,
       e.service_code,
       CAST(e.is_enable AS VARCHAR) AS is_enable,
       e.statistics_type,
       e.statistics_mode,
       d.interface_name,
       d.interface_code,
       d.interface_type,
       d.interface_url,
       d.service_type,
       d.interface_topic,
       b.aggregation_code,
       b.application_agency,
       CAST(b.datasource_num AS VARCHAR) AS datasource_num,
       CAST(b.equipment_num AS VARCHAR) AS equipment_num,
       CAST(b.tag_num AS VARCHAR) AS tag_num,
       f.production_processes,
       b.creator,
       b.updater,
       CASE WHEN epoch_us(b.create_time) % 1000000 = 0
            THEN strftime(b.create_time, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(b.create_time, '%Y-%m-%d %H:%M:%S.%f') END AS create_time,
       CASE WHEN epoch_us(b.update_time) % 1000000 = 0
            THEN strftime(b.update_time, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(b.update_time, '%Y-%m-%d %H:%M:%S.%f') END AS update_time
FROM rule_tags c
LEFT JOIN tag_points a ON a.site_id = c.site_id AND a.id = c.tag_id
LEFT JOIN data_sources g ON g.site_id = c.site_id AND g.id = a.device_id
LEFT JOIN calc_rules b ON b.site_id = c.site_id AND b.id = c.aggregation_relation_id
LEFT JOIN business_attributes z
       ON lower(strip_accents(z.name)) = lower(strip_accents(b.business_attribute))
LEFT JOIN equipment f ON f.site_id = c.site_id AND f.id = a.equipment_id
LEFT JOIN rule_services e ON e.site_id = c.site_id AND e.agg_relation_id = b.id
LEFT JOIN interfaces d ON d.site_id = c.site_id AND d.id = e.interface_id
LEFT JOIN workshop_codes y
       ON lower(strip_accents(y.base_name)) = lower(strip_accents(f.base_name))
      AND lower(strip_accents(y.workshop_name)) = lower(strip_accents(f.workshop))
), pl AS (
SELECT a.site_id,
       CAST(a.id AS VARCHAR) AS point_id,
       a.tag_name, a.tag_code, a.tag_desc, a.ori_tag_name,
       CAST(a.equipment_id AS VARCHAR) AS equipment_id,
       a.general_attribute, a.business_attribute, a.classification, a.verify_status,
       CAST(f.id AS VARCHAR) AS device_id,
       f.equipment_name, f.equipment_code, f.base_name, f.workshop, f.workshop_section,
       f.production_processes, f.equipment_type, f.equipment_sub_type, f.equipment_attribute,
       CAST(g.id AS VARCHAR) AS source_id,
       g.device_name AS source_device_name
FROM tag_points a
LEFT JOIN equipment f ON f.site_id = a.site_id AND f.id = a.equipment_id
LEFT JOIN data_sources g ON g.site_id = a.site_id AND g.id = a.device_id
)
SELECT 'calc_ledger' AS output, s.site_id, CAST(count(cl.site_id) AS BIGINT) AS rows
FROM sites s LEFT JOIN cl ON cl.site_id = s.site_id GROUP BY s.site_id
UNION ALL
SELECT 'point_ledger', s.site_id, CAST(count(pl.site_id) AS BIGINT)
FROM sites s LEFT JOIN pl ON pl.site_id = s.site_id GROUP BY s.site_id
UNION ALL
SELECT 'equipment_ledger', NULL::INTEGER, CAST(count(*) AS BIGINT) FROM equipment
