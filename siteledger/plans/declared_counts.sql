-- Declared numbers of data sources, equipment and points of each rule beside those linked to it.
SELECT *, coalesce(datasource_num = sources AND equipment_num = equipment AND tag_num = tags, false) AS consistent
FROM (
    SELECT r.site_id, r.id AS rule_id, r.datasource_num, r.equipment_num, r.tag_num,
           count(DISTINCT g.id) AS sources, count(DISTINCT f.id) AS equipment, count(DISTINCT p.id) AS tags
    FROM (SELECT DISTINCT site_id, id, datasource_num, equipment_num, tag_num FROM calc_rules) r
    LEFT JOIN rule_tags l ON l.site_id = r.site_id AND l.aggregation_relation_id = r.id
    LEFT JOIN tag_points p ON p.site_id = l.site_id AND p.id = l.tag_id
    LEFT JOIN equipment f ON f.site_id = p.site_id AND f.id = p.equipment_id
    LEFT JOIN data_sources g ON g.site_id = p.site_id AND g.id = p.device_id
    GROUP BY ALL)
