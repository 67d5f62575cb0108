-- Runs of one updater's rule edits with pauses of less than eight hours.
WITH edits AS (
    SELECT DISTINCT site_id, id, updater, update_time FROM calc_rules WHERE update_time IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN update_time - lag(update_time) OVER w < INTERVAL 8 HOUR THEN 0 ELSE 1 END AS starts
    FROM edits WINDOW w AS (PARTITION BY updater ORDER BY update_time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY updater ORDER BY update_time, site_id, id ROWS UNBOUNDED PRECEDING) AS burst FROM
        (SELECT updater, update_time, site_id, id, CASE WHEN row_number() OVER (PARTITION BY updater, update_time ORDER BY site_id, id) = 1
                THEN max(starts) OVER (PARTITION BY updater, update_time) ELSE 0 END AS starts FROM marked)
)
SELECT updater, min(update_time) AS first_edit, max(update_time) AS last_edit, count(*) AS edits,
       count(DISTINCT (site_id, id)) AS rules, list_sort(list(DISTINCT site_id)) AS sites
FROM numbered GROUP BY updater, burst
