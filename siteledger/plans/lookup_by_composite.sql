-- Equipment with the workshop code matching (site name, workshop) ignoring case and accents.
SELECT f.site_id, f.id, f.base_name, f.workshop, y.workshop_code
FROM equipment f LEFT JOIN workshop_codes y
  ON lower(strip_accents(y.base_name)) = lower(strip_accents(f.base_name))
 AND lower(strip_accents(y.workshop_name)) = lower(strip_accents(f.workshop))
