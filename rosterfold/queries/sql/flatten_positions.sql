-- uses: jobs
SELECT * RENAME (row_id AS line_no) FROM jobs WHERE source_system = 'source_1'
