-- The newest valid snapshot and the other one nearest 08:40 the day before (ties to the later).
WITH cat AS (
    SELECT DISTINCT snapshot_name,
           CASE WHEN regexp_full_match(snapshot_name, 'calc_ledger_[0-9]{14}')
                THEN try_strptime(substr(snapshot_name, 13), '%Y%m%d%H%M%S') END AS snapshot_time
    FROM ledger_snapshots),
v AS (SELECT * FROM cat WHERE snapshot_time IS NOT NULL),
newest AS (
    SELECT snapshot_name AS new_snapshot, snapshot_time AS new_time,
           CAST(CAST(snapshot_time AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL '8 hours 40 minutes' AS target_time
    FROM v ORDER BY snapshot_time DESC, snapshot_name DESC LIMIT 1),
pair AS (
    SELECT n.new_snapshot, n.new_time, n.target_time, v.snapshot_name AS old_snapshot, v.snapshot_time AS old_time
    FROM newest n JOIN v ON v.snapshot_name <> n.new_snapshot
    ORDER BY abs(epoch_us(v.snapshot_time) - epoch_us(n.target_time)), v.snapshot_time DESC LIMIT 1)
SELECT new_snapshot, new_time, target_time, old_snapshot, old_time FROM pair
