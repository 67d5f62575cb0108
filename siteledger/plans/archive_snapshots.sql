-- What each snapshot, in order of its name, brings to an archive of distinct rows.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_name) AS n,
           to_json(list_value(*COLUMNS(* EXCLUDE (snapshot_name, exported_at)))) AS content
    FROM ledger_snapshots
), held AS (SELECT DISTINCT n, content FROM numbered)
SELECT snapshot_name, count(*) AS rows, count(DISTINCT content) AS contents,
       (SELECT count(*) FROM held h WHERE h.n = s.n AND NOT EXISTS (SELECT 1 FROM held e WHERE e.n < s.n AND e.content = h.content)) AS new_contents,
       CASE WHEN n > 1 THEN (SELECT count(*) FROM held h WHERE h.n = s.n AND NOT EXISTS (SELECT 1 FROM held e WHERE e.n = s.n - 1 AND e.content = h.content)) END AS gained,
       CASE WHEN n > 1 THEN (SELECT count(*) FROM held h WHERE h.n = s.n - 1 AND NOT EXISTS (SELECT 1 FROM held e WHERE e.n = s.n AND e.content = h.content)) END AS lost
FROM numbered s GROUP BY snapshot_name, n
