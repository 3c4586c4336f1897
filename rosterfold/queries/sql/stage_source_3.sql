-- uses: contacts
SELECT contact_id, linkedin_id, full_name, first_name, last_name, job_line AS headline,
    summary AS about, town AS locality, country_code, connections, last_updated,
    'source_3' AS source_system
FROM contacts
WHERE linkedin_id IS NOT NULL
