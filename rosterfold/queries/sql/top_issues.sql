-- uses: quality_issues
SELECT source, (row_number() OVER (
        PARTITION BY source ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW'], severity), path, rule_no
    ))::INT AS issue_rank,
    path, issue, severity, metric
FROM quality_issues
QUALIFY issue_rank <= 5
