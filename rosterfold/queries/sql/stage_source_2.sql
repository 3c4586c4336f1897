-- uses: staged_nested
SELECT * RENAME (row_id AS row_no) FROM staged_nested WHERE source_system = 'source_2'
