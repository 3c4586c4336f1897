-- The records of the newest delivery, shaped like records_2. Their ids are negative.
-- uses: delivered_files
SELECT -row_number() OVER (ORDER BY file_path, place) AS row_id, doc,
    json_value(doc, '$.linkedin_id') ->> '$' AS linkedin_id
FROM delivered_files, unnest(docs) WITH ORDINALITY AS listed(doc, place)
WHERE delivery_date = (SELECT max(delivery_date) FROM source_2_files)
