-- Every site's equipment rows as text, without a site column.
SELECT CAST(id AS VARCHAR) AS id, equipment_name, equipment_code, base_name, workshop, workshop_section,
       production_processes, equipment_type, equipment_sub_type, equipment_attribute, asset_tag
FROM equipment
