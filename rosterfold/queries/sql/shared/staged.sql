-- The keyed rows of people, with their lists.
-- uses: people, jobs, schools, certificates
SELECT people.*, coalesce(COLUMNS(['experience', 'education', 'certifications']), [])
FROM people
LEFT JOIN (
    SELECT source_system, row_id, list(struct_pack(
        experience_id, company_name, company_linkedin_id, title, start_date, end_date, location,
        description, is_current, source_system
    ) ORDER BY job_no) AS experience
    FROM jobs GROUP BY source_system, row_id
) USING (source_system, row_id)
LEFT JOIN (
    SELECT source_system, row_id, list(struct_pack(
        education_id, institution_name, degree, field_of_study, start_date, end_date, source_system
    ) ORDER BY school_no) AS education
    FROM schools GROUP BY source_system, row_id
) USING (source_system, row_id)
LEFT JOIN (
    SELECT 'source_2' AS source_system, row_id, list(
        struct_pack(title, issuing_org, issue_date := NULL::DATE, credential_id) ORDER BY cert_no
    ) AS certifications
    FROM certificates GROUP BY row_id
) USING (source_system, row_id)
WHERE linkedin_id IS NOT NULL
