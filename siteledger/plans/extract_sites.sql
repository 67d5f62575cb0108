-- One status row per entity and site with the rows staged for it.
SELECT t.entity, s.site_id, s.site_name, 'ok' AS status, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows_staged
FROM sites s
CROSS JOIN (VALUES ('tag_points'), ('calc_rules'), ('rule_tags'), ('rule_services'), ('interfaces'), ('equipment'), ('data_sources')) t(entity)
LEFT JOIN (
SELECT 'tag_points' AS entity, site_id, count(*) AS rows FROM tag_points GROUP BY site_id
    UNION ALL SELECT 'calc_rules' AS entity, site_id, count(*) AS rows FROM calc_rules GROUP BY site_id
    UNION ALL SELECT 'rule_tags' AS entity, site_id, count(*) AS rows FROM rule_tags GROUP BY site_id
    UNION ALL SELECT 'rule_services' AS entity, site_id, count(*) AS rows FROM rule_services GROUP BY site_id
    UNION ALL SELECT 'interfaces' AS entity, site_id, count(*) AS rows FROM interfaces GROUP BY site_id
    UNION ALL SELECT 'equipment' AS entity, site_id, count(*) AS rows FROM equipment GROUP BY site_id
    UNION ALL SELECT 'data_sources' AS entity, site_id, count(*) AS rows FROM data_sources GROUP BY site_id
) c ON c.entity = t.entity AND c.site_id = s.site_id
