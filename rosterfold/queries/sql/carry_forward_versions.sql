-- uses: members
SELECT linkedin_id, arg_min(snapshot_date, snapshot_id) AS first_seen_on,
    arg_max(snapshot_date, snapshot_id) AS last_merged_on,
    arg_max(snapshot_date, snapshot_id) FILTER (is_change) AS last_changed_on,
    count(*) FILTER (is_change) AS record_version,
    max(snapshot_id) = (
        SELECT max(snapshot_id) FROM people_snapshots JOIN snapshot_catalog USING (snapshot_id)
    ) AS is_present
FROM (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY linkedin_id ORDER BY snapshot_id)
        AS is_change
    FROM members JOIN snapshot_catalog USING (snapshot_id)
)
GROUP BY linkedin_id
