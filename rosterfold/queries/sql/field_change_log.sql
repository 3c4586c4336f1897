-- uses: sent_values
SELECT update_id, field, linkedin_id,
    row_number() OVER (PARTITION BY linkedin_id, field ORDER BY standing DESC) AS change_no,
    old_value, value AS new_value, source_system, last_updated
FROM (
    SELECT *, lag(value) OVER (PARTITION BY linkedin_id, field ORDER BY standing DESC) AS old_value
    FROM sent_values
)
WHERE value IS DISTINCT FROM old_value
