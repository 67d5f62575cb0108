-- Links with their rule's and point's columns; the rule's and the point's
-- business_attribute stay apart.
SELECT c.site_id,
       CAST(c.tag_id AS VARCHAR) AS tag_id,
       b.aggregation_name,
       b.aggregation_code,
       b.business_attribute AS business_attribute_b,
       a.business_attribute AS business_attribute_a,
       a.tag_name
FROM rule_tags c
LEFT JOIN calc_rules b ON b.site_id = c.site_id AND b.id = c.aggregation_relation_id
LEFT JOIN tag_points a ON a.site_id = c.site_id AND a.id = c.tag_id
