-- uses: calendar, members
SELECT linkedin_id, valid_from, valid_to, snapshots, content.*
FROM (
    SELECT linkedin_id, content, min(snapshot_id) AS valid_from,
        last(next_id ORDER BY place) AS valid_to, count(*)::INT AS snapshots
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY linkedin_id, content ORDER BY place) AS run
        FROM members JOIN calendar USING (snapshot_id)
    )
    GROUP BY linkedin_id, content, run
)
