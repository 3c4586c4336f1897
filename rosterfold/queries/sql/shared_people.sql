-- The exact counts that key_overlap_approx estimates.
WITH key_sets AS (
    SELECT snapshot_id, list_distinct(list(linkedin_id)) AS keys FROM people_snapshots GROUP BY ALL
)
SELECT a.snapshot_id AS earlier_id, b.snapshot_id AS later_id, len(a.keys) AS earlier_keys,
    len(b.keys) AS later_keys, list_unique(a.keys || b.keys)::BIGINT AS union_keys,
    earlier_keys + later_keys - union_keys AS shared_keys
FROM key_sets AS a JOIN key_sets AS b ON a.snapshot_id < b.snapshot_id
