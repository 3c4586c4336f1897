-- The JSON objects of both feeds.
-- uses: json_texts
SELECT source, row_id, value FROM json_texts WHERE source <> 'files' AND json_type(value) = 'OBJECT'
