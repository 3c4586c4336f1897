-- uses: calendar, members, previous_members
SELECT snapshot_id, linkedin_id, previous_id,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
    coalesce(list_filter(
        json_keys(now), lambda f: json_extract(now, f)::VARCHAR <> json_extract(was, f)::VARCHAR
    ), []) AS changed_fields
FROM (SELECT snapshot_id, linkedin_id, to_json(content) AS now FROM members)
FULL JOIN (SELECT snapshot_id, linkedin_id, to_json(content) AS was FROM previous_members)
    USING (snapshot_id, linkedin_id)
JOIN calendar USING (snapshot_id)
WHERE previous_id IS NOT NULL AND now::VARCHAR IS DISTINCT FROM was::VARCHAR
