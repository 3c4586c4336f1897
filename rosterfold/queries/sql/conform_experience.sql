-- uses: jobs
SELECT * RENAME (row_id AS row_no) FROM jobs WHERE source_system = 'source_2'
