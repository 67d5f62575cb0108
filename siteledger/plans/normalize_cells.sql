-- The newest snapshot's tag_id, verify_status and datasource_num after a spreadsheet round trip.
WITH newest AS (
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL)
SELECT snapshot_name, snapshot_time FROM v ORDER BY snapshot_time DESC, snapshot_name DESC LIMIT 1
)
SELECT tag_id,
       CASE WHEN verify_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_full_match(verify_status, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CASE WHEN (CASE WHEN rtrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 2), '0') = '' THEN coalesce(nullif(ltrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 1), '0'), ''), '0') ELSE coalesce(nullif(ltrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 1), '0'), ''), '0') || '.' || rtrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 2), '0') END) = '0' THEN '0' WHEN starts_with(verify_status, '-') THEN '-' || (CASE WHEN rtrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 2), '0') = '' THEN coalesce(nullif(ltrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 1), '0'), ''), '0') ELSE coalesce(nullif(ltrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 1), '0'), ''), '0') || '.' || rtrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 2), '0') END) ELSE (CASE WHEN rtrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 2), '0') = '' THEN coalesce(nullif(ltrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 1), '0'), ''), '0') ELSE coalesce(nullif(ltrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 1), '0'), ''), '0') || '.' || rtrim(split_part(regexp_replace(verify_status, '^[+-]', ''), '.', 2), '0') END) END
            ELSE verify_status END AS verify_status,
       CASE WHEN datasource_num IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_full_match(datasource_num, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CASE WHEN (CASE WHEN rtrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 2), '0') = '' THEN coalesce(nullif(ltrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 1), '0'), ''), '0') ELSE coalesce(nullif(ltrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 1), '0'), ''), '0') || '.' || rtrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 2), '0') END) = '0' THEN '0' WHEN starts_with(datasource_num, '-') THEN '-' || (CASE WHEN rtrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 2), '0') = '' THEN coalesce(nullif(ltrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 1), '0'), ''), '0') ELSE coalesce(nullif(ltrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 1), '0'), ''), '0') || '.' || rtrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 2), '0') END) ELSE (CASE WHEN rtrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 2), '0') = '' THEN coalesce(nullif(ltrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 1), '0'), ''), '0') ELSE coalesce(nullif(ltrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 1), '0'), ''), '0') || '.' || rtrim(split_part(regexp_replace(datasource_num, '^[+-]', ''), '.', 2), '0') END) END
            ELSE datasource_num END AS datasource_num
FROM ledger_snapshots WHERE snapshot_name = (SELECT snapshot_name FROM newest)
