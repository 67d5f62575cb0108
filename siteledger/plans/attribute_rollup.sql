-- Rules and points of each business attribute and of all attributes below it.
WITH RECURSIVE pairs AS (
    SELECT c.parent_id AS above, c.id AS below FROM business_attributes c JOIN business_attributes p ON p.id = c.parent_id
    UNION
    SELECT s.parent_id, b.below FROM pairs b JOIN business_attributes s ON s.id = b.above JOIN business_attributes p ON p.id = s.parent_id
), covers AS (
    SELECT above AS attribute_id, below AS member FROM pairs UNION SELECT id, id FROM business_attributes
), owned AS (
    SELECT DISTINCT v.attribute_id, r.site_id, r.id
    FROM calc_rules r
    JOIN business_attributes z ON lower(strip_accents(z.name)) = lower(strip_accents(r.business_attribute))
    JOIN covers v ON v.member = z.id
), linked AS (
    SELECT DISTINCT o.attribute_id, p.site_id, p.id
    FROM owned o
    JOIN rule_tags l ON l.site_id = o.site_id AND l.aggregation_relation_id = o.id
    JOIN tag_points p ON p.site_id = l.site_id AND p.id = l.tag_id
)
SELECT id AS attribute_id, name,
       (SELECT count(*) FROM pairs WHERE above = z.id AND below <> z.id) AS below,
       (SELECT count(*) FROM owned WHERE attribute_id = z.id) AS rules,
       (SELECT count(*) FROM linked WHERE attribute_id = z.id) AS points,
       EXISTS (SELECT 1 FROM pairs WHERE above = z.id AND below = z.id) AS in_loop
FROM business_attributes z
