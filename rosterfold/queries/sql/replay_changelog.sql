-- The newest snapshot's people, each with the start of their last stretch of equal content.
-- uses: calendar, members
SELECT linkedin_id, content.*, unchanged_since
FROM (
    SELECT *, min(snapshot_id) OVER (PARTITION BY linkedin_id, content, run) AS unchanged_since
    FROM (
        SELECT *,
            place - row_number() OVER (PARTITION BY linkedin_id, content ORDER BY place) AS run
        FROM members JOIN calendar USING (snapshot_id)
    )
)
WHERE next_id IS NULL
