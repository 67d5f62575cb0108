-- One row per rule and service (disabled kept) with the service's interface.
SELECT b.site_id, b.id AS rule_id, e.service_code, e.is_enable, d.interface_code
FROM calc_rules b
LEFT JOIN rule_services e ON e.site_id = b.site_id AND e.agg_relation_id = b.id
LEFT JOIN interfaces d ON d.site_id = e.site_id AND d.id = e.interface_id
