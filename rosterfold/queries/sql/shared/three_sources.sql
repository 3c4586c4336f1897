-- The keyed rows of all three sources in one flat shape.
-- uses: people, contacts
SELECT * FROM people WHERE linkedin_id IS NOT NULL
UNION ALL BY NAME
SELECT 'source_3' AS source_system, contact_id AS row_id, linkedin_id, full_name, first_name,
    last_name, job_line AS headline, summary AS about, town AS locality, country_code, connections,
    last_updated
FROM contacts
WHERE linkedin_id IS NOT NULL
