-- Rules none of whose services is enabled, with their service counts.
SELECT r.site_id, r.id AS rule_id,
       CAST((SELECT count(*) FROM rule_services e WHERE e.site_id = r.site_id AND e.agg_relation_id = r.id) AS BIGINT) AS services
FROM (SELECT DISTINCT site_id, id FROM calc_rules) r
WHERE NOT EXISTS (SELECT 1 FROM rule_services e
                  WHERE e.site_id = r.site_id AND e.agg_relation_id = r.id AND e.is_enable = 1)
