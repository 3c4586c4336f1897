-- uses: calendar
WITH content AS (SELECT * EXCLUDE (row_id, source_system, last_updated) FROM people_snapshots),
now AS (SELECT content.* FROM content JOIN calendar USING (snapshot_id) WHERE previous_id IS NOT NULL),
was AS (
    SELECT content.* REPLACE (next_id AS snapshot_id)
    FROM content JOIN calendar USING (snapshot_id) WHERE next_id IS NOT NULL
)
SELECT snapshot_id, 'added' AS side, * EXCLUDE (snapshot_id) FROM (FROM now EXCEPT FROM was)
UNION ALL
SELECT snapshot_id, 'removed', * EXCLUDE (snapshot_id) FROM (FROM was EXCEPT FROM now)
