-- Names with no dictionary entry, matching ignoring case and accents.
SELECT 'attribute' AS lookup, site_id, business_attribute AS value1, NULL::VARCHAR AS value2,
       CAST(count(*) AS BIGINT) AS rows
FROM calc_rules r
WHERE business_attribute IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM business_attributes z
    WHERE lower(strip_accents(z.name)) = lower(strip_accents(r.business_attribute)))
GROUP BY site_id, business_attribute
UNION ALL
SELECT 'workshop', site_id, base_name, workshop, CAST(count(*) AS BIGINT)
FROM equipment f
WHERE base_name IS NOT NULL AND workshop IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM workshop_codes y
    WHERE lower(strip_accents(y.base_name)) = lower(strip_accents(f.base_name))
      AND lower(strip_accents(y.workshop_name)) = lower(strip_accents(f.workshop)))
GROUP BY site_id, base_name, workshop
