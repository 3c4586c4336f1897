-- uses: staged, canonical
SELECT 'row_count' AS check_name, item, n
FROM (VALUES
    ('raw_source_1', (SELECT count(*) FROM raw_source_1)),
    ('raw_source_2', (SELECT count(*) FROM raw_source_2)),
    ('stg_source_1', (SELECT count(*) FROM staged WHERE source_system = 'source_1')),
    ('stg_source_2', (SELECT count(*) FROM staged WHERE source_system = 'source_2')),
    ('people_canonical', (SELECT count(*) FROM canonical)),
    ('serving_export', (SELECT count(*) FROM canonical))
) AS sizes(item, n)
UNION ALL
SELECT 'duplicates', 'linkedin_id', count(*)
FROM (SELECT 1 FROM canonical GROUP BY linkedin_id HAVING count(*) > 1)
UNION ALL
SELECT 'sources', array_to_string(source_systems, ','), count(*) FROM canonical GROUP BY ALL
UNION ALL
SELECT 'errors', len(errors)::VARCHAR, count(*) FROM canonical GROUP BY ALL
