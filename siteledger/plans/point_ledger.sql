-- Stored point ledger: every point with its matched equipment and data source
-- at the same site, every value as text.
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
