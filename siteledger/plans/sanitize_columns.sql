-- Cleaned column names of the snapshot table and the attribute dictionary:
-- explicit renames first, then only letters, digits and '_' are kept.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       CASE WHEN table_name = 'business_attributes' AND column_name = 'id' THEN '业务属性ID'
            WHEN table_name = 'business_attributes' AND column_name = 'name' THEN '业务属性名称'
            ELSE regexp_replace(column_name, '[^\p{L}\p{N}_]', '', 'g') END AS clean_name
FROM information_schema.columns
WHERE table_name IN ('ledger_snapshots', 'business_attributes')
