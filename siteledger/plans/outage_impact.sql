-- What each equipment and data source takes down with it when it fails.
WITH assets AS (
    SELECT DISTINCT 'equipment' AS asset_type, site_id, id AS asset_id FROM equipment
    UNION ALL
    SELECT DISTINCT 'data_source', site_id, id FROM data_sources),
hits AS (
    SELECT a.*, p.id AS tag_id, r.id AS rule_id, i.id AS interface_id, i.service_type
    FROM assets a
    LEFT JOIN (SELECT DISTINCT site_id, id, equipment_id, device_id FROM tag_points) p
           ON p.site_id = a.site_id
          AND a.asset_id = CASE a.asset_type WHEN 'equipment' THEN p.equipment_id ELSE p.device_id END
    LEFT JOIN (SELECT DISTINCT site_id, tag_id, aggregation_relation_id FROM rule_tags) l
           ON l.site_id = p.site_id AND l.tag_id = p.id
    LEFT JOIN (SELECT DISTINCT site_id, id FROM calc_rules) r
           ON r.site_id = l.site_id AND r.id = l.aggregation_relation_id
    LEFT JOIN (SELECT DISTINCT site_id, agg_relation_id, interface_id FROM rule_services WHERE is_enable = 1) s
           ON s.site_id = r.site_id AND s.agg_relation_id = r.id
    LEFT JOIN interfaces i ON i.site_id = s.site_id AND i.id = s.interface_id)
SELECT asset_type, site_id, asset_id, count(DISTINCT tag_id) AS points, count(DISTINCT rule_id) AS rules,
       count(DISTINCT interface_id) AS interfaces,
       coalesce(list_sort(list(DISTINCT service_type) FILTER (service_type IS NOT NULL)), []) AS consumers
FROM hits GROUP BY ALL
