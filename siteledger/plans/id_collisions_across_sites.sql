-- Per entity: distinct ids, ids present at two or more sites, most sites sharing one id.
SELECT 'tag_points' AS entity, CAST(count(*) AS BIGINT) AS distinct_ids, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS shared_ids, CAST(coalesce(max(n), 0) AS INTEGER) AS max_sites FROM (SELECT id, count(DISTINCT site_id) AS n FROM tag_points GROUP BY id)
UNION ALL
SELECT 'calc_rules' AS entity, CAST(count(*) AS BIGINT) AS distinct_ids, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS shared_ids, CAST(coalesce(max(n), 0) AS INTEGER) AS max_sites FROM (SELECT id, count(DISTINCT site_id) AS n FROM calc_rules GROUP BY id)
UNION ALL
SELECT 'equipment' AS entity, CAST(count(*) AS BIGINT) AS distinct_ids, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS shared_ids, CAST(coalesce(max(n), 0) AS INTEGER) AS max_sites FROM (SELECT id, count(DISTINCT site_id) AS n FROM equipment GROUP BY id)
UNION ALL
SELECT 'data_sources' AS entity, CAST(count(*) AS BIGINT) AS distinct_ids, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS shared_ids, CAST(coalesce(max(n), 0) AS INTEGER) AS max_sites FROM (SELECT id, count(DISTINCT site_id) AS n FROM data_sources GROUP BY id)
