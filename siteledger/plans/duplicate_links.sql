-- Whole rule-point link rows that occur more than once.
SELECT aggregation_relation_id, tag_id, site_id, business_info1, business_info2, business_info3,
       CAST(count(*) AS BIGINT) AS copies
FROM rule_tags GROUP BY ALL HAVING count(*) > 1
