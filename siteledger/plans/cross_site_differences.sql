-- Settings in which sites differ for rules of the same name.
WITH cells AS (
    SELECT r.aggregation_name, r.site_id, unnest([
               {'field': 'business_attribute', 'value': r.business_attribute},
               {'field': 'aggregation_dimension', 'value': r.aggregation_dimension},
               {'field': 'application_agency', 'value': r.application_agency},
               {'field': 'statistics_type', 'value': s.statistics_type},
               {'field': 'statistics_mode', 'value': s.statistics_mode}], recursive := true)
    FROM calc_rules r LEFT JOIN rule_services s ON s.site_id = r.site_id AND s.agg_relation_id = r.id
    WHERE r.aggregation_name IS NOT NULL),
by_site AS (
    SELECT aggregation_name, field, site_id,
           coalesce(list_sort(list(DISTINCT value) FILTER (value IS NOT NULL)), []) AS values
    FROM cells GROUP BY ALL)
SELECT * FROM by_site
WINDOW names AS (PARTITION BY aggregation_name, field)
QUALIFY min(to_json(values)::VARCHAR) OVER names <> max(to_json(values)::VARCHAR) OVER names
