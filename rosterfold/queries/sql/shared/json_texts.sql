-- Every line and file of JSON text, with its value if it is valid. DuckDB alone would also
-- accept NaN, Infinity and trailing commas.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND NOT regexp_matches(
    regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
) THEN text::JSON END AS value
FROM (
    SELECT 'source_1' AS source, line_no AS row_id, NULL AS file_path, json_line AS text
    FROM source_1_lines
    UNION ALL SELECT 'source_2', row_no, NULL, json_line FROM raw_source_2
    UNION ALL SELECT 'files', NULL, file_path, file_text FROM source_2_files
)
