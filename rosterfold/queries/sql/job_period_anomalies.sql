-- uses: jobs
SELECT source_system, row_id, job_no, anomaly, linkedin_id, start_date, end_date
FROM jobs, LATERAL (VALUES
    ('NO_START', start_date IS NULL),
    ('UNREADABLE_END', end_date IS NULL AND NOT is_current),
    ('ENDS_BEFORE_START', end_date < start_date),
    ('FUTURE_START', start_date > DATE '2026-02-05'),
    ('FUTURE_END', end_date > DATE '2026-02-05')
) AS rules(anomaly, shown)
WHERE shown
