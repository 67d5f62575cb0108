-- The newest valid snapshot by the time in its name.
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL)
SELECT snapshot_name, snapshot_time FROM v ORDER BY snapshot_time DESC, snapshot_name DESC LIMIT 1
