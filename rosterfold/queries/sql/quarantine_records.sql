-- uses: records_2, people
WITH judged AS (
    SELECT source_system AS source, row_id, CASE
        WHEN source_system = 'source_2' AND row_id IN (SELECT row_id FROM records_2 WHERE doc IS NULL)
            THEN ['json_line', 'INVALID_JSON', '']
        WHEN linkedin_id IS NULL THEN ['linkedin_id', 'NULL_VALUE', '']
        WHEN raw_number IS NOT NULL AND number IS NULL THEN ['linkedin_num_id', 'INVALID_INT64', raw_number]
    END AS reason
    FROM people
)
SELECT source, row_id, reason[1] AS field, reason[2] AS error, reason[3] AS raw_value,
    count(reason) OVER feed / count(*) OVER feed AS invalid_share
FROM judged
WINDOW feed AS (PARTITION BY source)
QUALIFY reason IS NOT NULL
