-- Rows per site of every site table, zero for sites without rows.
SELECT t.table_name, s.site_id, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM sites s
CROSS JOIN (VALUES ('tag_points'), ('calc_rules'), ('rule_tags'), ('rule_services'), ('interfaces'), ('equipment'), ('data_sources')) t(table_name)
LEFT JOIN (
SELECT 'tag_points' AS table_name, site_id, count(*) AS rows FROM tag_points GROUP BY site_id
    UNION ALL SELECT 'calc_rules' AS table_name, site_id, count(*) AS rows FROM calc_rules GROUP BY site_id
    UNION ALL SELECT 'rule_tags' AS table_name, site_id, count(*) AS rows FROM rule_tags GROUP BY site_id
    UNION ALL SELECT 'rule_services' AS table_name, site_id, count(*) AS rows FROM rule_services GROUP BY site_id
    UNION ALL SELECT 'interfaces' AS table_name, site_id, count(*) AS rows FROM interfaces GROUP BY site_id
    UNION ALL SELECT 'equipment' AS table_name, site_id, count(*) AS rows FROM equipment GROUP BY site_id
    UNION ALL SELECT 'data_sources' AS table_name, site_id, count(*) AS rows FROM data_sources GROUP BY site_id
) c ON c.table_name = t.table_name AND c.site_id = s.site_id
