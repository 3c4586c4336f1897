-- uses: refreshed_records as records_2, canonical
SELECT linkedin_id, full_name, headline, connections, followers, source_systems,
    len(experience) AS jobs, CASE
        WHEN coalesce(two.row_id, 0) >= 0 THEN 'kept'
        WHEN one IS NOT NULL OR linkedin_id IN (
            SELECT json_value(value, '$.linkedin_id') ->> '$' FROM json_texts WHERE source = 'source_2'
        ) THEN 'refreshed'
        ELSE 'inserted'
    END AS action
FROM canonical
