-- Exported point ledgers of the export sites in one table, led by the site's name.
SELECT s.site_name, x.* FROM (
SELECT a.site_id,
       CAST(a.id AS VARCHAR) AS point_id,
       a.tag_name, a.tag_code, a.tag_desc, a.ori_tag_name,
       CAST(a.equipment_id AS VARCHAR) AS equipment_id,
       a.general_attribute, a.business_attribute, a.classification, a.verify_status,
       CAST(a.device_id AS VARCHAR) AS device_id,
       f.equipment_name, f.equipment_code, f.base_name, f.workshop, f.workshop_section, f.production_processes, f.equipment_type, f.equipment_sub_type, f.equipment_attribute,
       g.device_name AS source_device_name
FROM tag_points a
LEFT JOIN equipment f ON f.site_id = a.site_id AND f.id IS NOT DISTINCT FROM a.equipment_id
LEFT JOIN data_sources g ON g.site_id = a.site_id AND g.id IS NOT DISTINCT FROM a.device_id
) x JOIN sites s ON s.site_id = x.site_id
WHERE s.export_enabled
