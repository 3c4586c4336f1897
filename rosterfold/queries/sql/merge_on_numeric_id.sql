-- uses: people
SELECT number AS linkedin_num_id, md5(number::VARCHAR) AS canonical_id,
    min(linkedin_id) FILTER (source_system = 'source_1') AS source_1_slug,
    min(linkedin_id) FILTER (source_system = 'source_2') AS source_2_slug,
    arg_min(COLUMNS(['full_name', 'headline']), source_system),
    list(source_system ORDER BY source_system) AS source_systems
FROM (
    SELECT * FROM people WHERE number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source_system, number)
)
GROUP BY number
