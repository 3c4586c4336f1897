-- Source 2's records once the newest delivery has replaced those of the people that it names.
-- uses: json_texts, newest_records
SELECT * FROM newest_records
UNION ALL
SELECT row_id, value, json_value(value, '$.linkedin_id') ->> '$' AS slug
FROM json_texts
WHERE source = 'source_2'
    AND slug NOT IN (SELECT linkedin_id FROM newest_records WHERE linkedin_id IS NOT NULL)
