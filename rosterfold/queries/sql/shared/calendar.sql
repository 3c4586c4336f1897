-- The snapshots that have rows, each with its neighbours.
SELECT snapshot_id, lag(snapshot_id) OVER in_order AS previous_id,
    lead(snapshot_id) OVER in_order AS next_id, row_number() OVER in_order AS place
FROM (SELECT DISTINCT snapshot_id FROM people_snapshots)
WINDOW in_order AS (ORDER BY snapshot_id)
