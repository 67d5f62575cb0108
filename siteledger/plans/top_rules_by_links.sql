-- Per site, the ten rules linked to the most distinct points, ties by rule id.
SELECT site_id, CAST(rank AS INTEGER) AS rank, rule_id, tag_count FROM (
    SELECT site_id, aggregation_relation_id AS rule_id, CAST(count(DISTINCT tag_id) AS BIGINT) AS tag_count,
           row_number() OVER (PARTITION BY site_id ORDER BY count(DISTINCT tag_id) DESC, aggregation_relation_id) AS rank
    FROM rule_tags GROUP BY site_id, aggregation_relation_id)
WHERE rank <= 10
