-- uses: members
SELECT linkedin_id,
    any_value(
        COLUMNS('full_name|headline|about|location_display|connections|followers')
        ORDER BY last_updated DESC NULLS LAST, source_system, update_id DESC NULLS LAST
    ),
    max(last_updated) AS last_updated, count(row_id) = 0 AS is_new
FROM (
    SELECT * FROM profile_updates WHERE linkedin_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM members WHERE snapshot_id = (SELECT max(snapshot_id) FROM people_snapshots)
)
GROUP BY linkedin_id
