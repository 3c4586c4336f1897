-- uses: staged, canonical
SELECT * FROM (VALUES
    ('raw_source_1', (SELECT count(*) FROM raw_source_1)),
    ('raw_source_2', (SELECT count(*) FROM raw_source_2)),
    ('stg_source_1', (SELECT count(*) FROM staged WHERE source_system = 'source_1')),
    ('stg_source_2', (SELECT count(*) FROM staged WHERE source_system = 'source_2')),
    ('people_canonical', (SELECT count(*) FROM canonical))
) AS sizes(table_name, row_count)
