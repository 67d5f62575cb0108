-- The nearest dictionary entries, within two edits, for names that find none.
WITH unmatched AS (
    SELECT DISTINCT 'attribute' AS lookup, site_id, business_attribute AS value1, NULL::VARCHAR AS value2
    FROM calc_rules r
    WHERE business_attribute IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM business_attributes z WHERE lower(strip_accents(z.name)) = lower(strip_accents(r.business_attribute)))
    UNION ALL
    SELECT DISTINCT 'workshop', site_id, base_name, workshop
    FROM equipment f
    WHERE base_name IS NOT NULL AND workshop IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM workshop_codes y WHERE lower(strip_accents(y.base_name)) = lower(strip_accents(f.base_name))
          AND lower(strip_accents(y.workshop_name)) = lower(strip_accents(f.workshop)))
), entries AS (
    SELECT DISTINCT 'attribute' AS lookup, name AS e1, NULL::VARCHAR AS e2 FROM business_attributes
    UNION ALL
    SELECT DISTINCT 'workshop', base_name, workshop_name FROM workshop_codes
), compared AS (
    SELECT u.*, e1, e2, levenshtein(lower(strip_accents(value1)), lower(strip_accents(e1)))
        + coalesce(levenshtein(lower(strip_accents(value2)), lower(strip_accents(e2))), 0) AS distance
    FROM unmatched u JOIN entries e USING (lookup)
), near AS (
    SELECT * FROM compared WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY lookup, site_id, value1, value2)
)
SELECT u.lookup, u.site_id, u.value1, u.value2, n.e1 AS suggestion1, n.e2 AS suggestion2, CAST(n.distance AS INTEGER) AS distance
FROM unmatched u LEFT JOIN near n
  ON n.lookup = u.lookup AND n.site_id = u.site_id AND n.value1 = u.value1 AND n.value2 IS NOT DISTINCT FROM u.value2
