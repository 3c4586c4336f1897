-- uses: records_2, staged
SELECT records_2.row_id AS row_no, CASE
        WHEN doc IS NULL THEN 'invalid_json' WHEN staged.row_id IS NULL THEN 'no_key' ELSE 'staged'
    END AS outcome,
    staged.linkedin_id, full_name, headline, connections, len(experience) AS jobs, len(errors) AS errors
FROM records_2 LEFT JOIN staged ON source_system = 'source_2' AND staged.row_id = records_2.row_id
