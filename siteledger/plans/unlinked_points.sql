-- Points that no rule links to at their site.
SELECT DISTINCT p.site_id, p.id AS point_id FROM tag_points p
WHERE NOT EXISTS (SELECT 1 FROM rule_tags c WHERE c.site_id = p.site_id AND c.tag_id = p.id)
