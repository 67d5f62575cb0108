-- Rule names used by two or more rule ids at one site.
SELECT site_id, aggregation_name, list_sort(list(DISTINCT id)) AS rule_ids
FROM calc_rules WHERE aggregation_name IS NOT NULL
GROUP BY site_id, aggregation_name HAVING count(DISTINCT id) >= 2
