-- Each distinct snapshot name, its name time (NULL when invalid) and the name formatted back.
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL)
SELECT snapshot_name, snapshot_time,
       CASE WHEN snapshot_time IS NOT NULL THEN 'calc_ledger_' || strftime(snapshot_time, '%Y%m%d%H%M%S') END AS formatted
FROM cat
