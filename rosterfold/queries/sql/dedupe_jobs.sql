-- uses: jobs
SELECT source_system, row_id, job_no, linkedin_id, company_name, title, start_date, end_date,
    is_current, count(*) OVER same AS copies, count(DISTINCT source_system) OVER same = 2 AS in_both
FROM jobs
WINDOW same AS (
    PARTITION BY linkedin_id, ifnull(company_name, ''), ifnull(title, ''), strftime(start_date, '%Y%m')
)
QUALIFY row_number() OVER (same ORDER BY source_system, row_id DESC, job_no) = 1
