-- The records that sample_two_stage draws.
-- uses: delivered_files
SELECT file_path, place::INT AS record_no, json_value(doc, '$.linkedin_id') ->> '$' AS linkedin_id
FROM (SELECT * FROM delivered_files ORDER BY md5('0:' || file_path) LIMIT 50),
    unnest(docs) WITH ORDINALITY AS listed(doc, place)
QUALIFY 200 >= row_number() OVER (
    PARTITION BY file_path ORDER BY md5(format('0:{}:{}', file_path, place))
)
