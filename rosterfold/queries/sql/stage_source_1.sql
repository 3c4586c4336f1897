-- uses: staged_nested
SELECT * RENAME (row_id AS line_no) FROM staged_nested WHERE source_system = 'source_1'
