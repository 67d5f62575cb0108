-- Per reference and site: rows, NULL references and references to nothing at the site.
SELECT 'rule_tags.tag_id' AS reference, s.site_id,
       CAST(count(x.site_id) AS BIGINT) AS total_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM tag_points t WHERE t.site_id = x.site_id AND t.id = x.v)) AS BIGINT) AS dangling_rows
FROM sites s LEFT JOIN (SELECT site_id, tag_id AS v FROM rule_tags) x ON x.site_id = s.site_id
GROUP BY s.site_id
UNION ALL
SELECT 'rule_tags.aggregation_relation_id' AS reference, s.site_id,
       CAST(count(x.site_id) AS BIGINT) AS total_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM calc_rules t WHERE t.site_id = x.site_id AND t.id = x.v)) AS BIGINT) AS dangling_rows
FROM sites s LEFT JOIN (SELECT site_id, aggregation_relation_id AS v FROM rule_tags) x ON x.site_id = s.site_id
GROUP BY s.site_id
UNION ALL
SELECT 'rule_services.agg_relation_id' AS reference, s.site_id,
       CAST(count(x.site_id) AS BIGINT) AS total_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM calc_rules t WHERE t.site_id = x.site_id AND t.id = x.v)) AS BIGINT) AS dangling_rows
FROM sites s LEFT JOIN (SELECT site_id, agg_relation_id AS v FROM rule_services) x ON x.site_id = s.site_id
GROUP BY s.site_id
UNION ALL
SELECT 'rule_services.interface_id' AS reference, s.site_id,
       CAST(count(x.site_id) AS BIGINT) AS total_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM interfaces t WHERE t.site_id = x.site_id AND t.id = x.v)) AS BIGINT) AS dangling_rows
FROM sites s LEFT JOIN (SELECT site_id, interface_id AS v FROM rule_services) x ON x.site_id = s.site_id
GROUP BY s.site_id
UNION ALL
SELECT 'tag_points.equipment_id' AS reference, s.site_id,
       CAST(count(x.site_id) AS BIGINT) AS total_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM equipment t WHERE t.site_id = x.site_id AND t.id = x.v)) AS BIGINT) AS dangling_rows
FROM sites s LEFT JOIN (SELECT site_id, equipment_id AS v FROM tag_points) x ON x.site_id = s.site_id
GROUP BY s.site_id
UNION ALL
SELECT 'tag_points.device_id' AS reference, s.site_id,
       CAST(count(x.site_id) AS BIGINT) AS total_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(x.site_id) FILTER (WHERE x.v IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM data_sources t WHERE t.site_id = x.site_id AND t.id = x.v)) AS BIGINT) AS dangling_rows
FROM sites s LEFT JOIN (SELECT site_id, device_id AS v FROM tag_points) x ON x.site_id = s.site_id
GROUP BY s.site_id
