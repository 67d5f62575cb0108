-- Per site: calculation-ledger rows and how many found each lookup.
WITH l AS (
    SELECT c.site_id, a.id AS a_id, g.id AS g_id, b.id AS b_id, z.id AS z_id, f.id AS f_id,
           y.workshop_code AS y_code, e.agg_relation_id AS e_id, d.id AS d_id
    FROM rule_tags c
    LEFT JOIN tag_points a ON a.site_id = c.site_id AND a.id = c.tag_id
    LEFT JOIN data_sources g ON g.site_id = c.site_id AND g.id = a.device_id
    LEFT JOIN calc_rules b ON b.site_id = c.site_id AND b.id = c.aggregation_relation_id
    LEFT JOIN business_attributes z ON lower(strip_accents(z.name)) = lower(strip_accents(b.business_attribute))
    LEFT JOIN equipment f ON f.site_id = c.site_id AND f.id = a.equipment_id
    LEFT JOIN rule_services e ON e.site_id = c.site_id AND e.agg_relation_id = b.id
    LEFT JOIN interfaces d ON d.site_id = c.site_id AND d.id = e.interface_id
    LEFT JOIN workshop_codes y ON lower(strip_accents(y.base_name)) = lower(strip_accents(f.base_name))
                              AND lower(strip_accents(y.workshop_name)) = lower(strip_accents(f.workshop)))
SELECT s.site_id, CAST(count(l.site_id) AS BIGINT) AS rows,
       CAST(count(a_id) AS BIGINT) AS with_point, CAST(count(g_id) AS BIGINT) AS with_source,
       CAST(count(b_id) AS BIGINT) AS with_rule, CAST(count(z_id) AS BIGINT) AS with_attribute,
       CAST(count(f_id) AS BIGINT) AS with_equipment, CAST(count(y_code) AS BIGINT) AS with_workshop_code,
       CAST(count(e_id) AS BIGINT) AS with_service, CAST(count(d_id) AS BIGINT) AS with_interface
FROM sites s LEFT JOIN l ON l.site_id = s.site_id GROUP BY s.site_id
