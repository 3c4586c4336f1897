-- uses: canonical
SELECT linkedin_id, full_name, e.field, e.error, e.raw_value, len(errors)::INT AS row_errors
FROM canonical, unnest(errors) AS listed(e)
WHERE e.error = 'EXTRA_WHITESPACE'
