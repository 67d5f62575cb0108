-- Every snapshot row's record key with NULL parts read as 未知.
SELECT snapshot_name, coalesce(base_name, '未知') AS base_name,
       coalesce(aggregation_name, '未知') AS aggregation_name, coalesce(tag_id, '未知') AS tag_id
FROM ledger_snapshots
