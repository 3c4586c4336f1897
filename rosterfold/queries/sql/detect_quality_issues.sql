-- uses: quality_issues
SELECT * EXCLUDE (rule_no) FROM quality_issues
