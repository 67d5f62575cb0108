-- Rules with the attribute id whose name matches ignoring case and accents.
SELECT b.site_id, b.id AS rule_id, b.business_attribute, z.id AS attribute_id
FROM calc_rules b LEFT JOIN business_attributes z
  ON lower(strip_accents(z.name)) = lower(strip_accents(b.business_attribute))
