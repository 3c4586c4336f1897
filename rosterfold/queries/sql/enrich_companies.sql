-- uses: jobs, companies
SELECT row_id AS row_no, job_no, linkedin_id, jobs.company_name, company_id, headcount, industry,
    financing_status
FROM jobs
LEFT JOIN companies
    ON nullif(lower(trim(jobs.company_name, ' ')), '') = lower(trim(companies.company_name, ' '))
WHERE source_system = 'source_2'
QUALIFY row_number() OVER (PARTITION BY row_id, job_no ORDER BY people DESC, company_id) = 1
