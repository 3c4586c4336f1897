-- Source 2's raw rows; doc is null unless the line is a JSON object.
-- uses: json_texts
SELECT row_id, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc,
    json_value(doc, '$.linkedin_id') ->> '$' AS linkedin_id
FROM json_texts
WHERE source = 'source_2'
