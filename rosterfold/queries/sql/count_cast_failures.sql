-- uses: records_2
WITH texts AS (
    SELECT field, unnest(found) ->> '$' AS text
    FROM records_2, LATERAL (VALUES
        ('linkedin_num_id', [json_value(doc, '$.linkedin_num_id')]),
        ('connections', [json_value(doc, '$.connections')]),
        ('followers', [json_value(doc, '$.followers')]),
        ('experience[].start_date', json_value(doc, '$.experience[*].start_date')),
        ('experience[].end_date', json_value(doc, '$.experience[*].end_date'))
    ) AS fields(field, found)
    UNION ALL
    SELECT unnest([
        'linkedin_num_id', 'connections', 'followers', 'experience[].start_date', 'experience[].end_date'
    ]), NULL
)
SELECT field, count(text) AS present, count(text) FILTER (CASE
        WHEN field LIKE '%end_date' AND text = 'Present' THEN false
        WHEN field LIKE '%date' THEN
            try_strptime(regexp_extract(text, '^ *([A-Za-z]+ \d{4}) *$', 1), ['%b %Y', '%B %Y']) IS NULL
        ELSE try_cast(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS BIGINT) IS NULL
    END) AS failed,
    failed / nullif(present, 0) AS failure_rate
FROM texts
GROUP BY field
