-- Rule-point links with their point at the same site.
SELECT c.site_id, c.aggregation_relation_id, c.tag_id, a.tag_name, a.equipment_id
FROM rule_tags c LEFT JOIN tag_points a ON a.site_id = c.site_id AND a.id = c.tag_id
