-- uses: json_texts
SELECT line_no, json_line
FROM (SELECT * FROM source_1_lines ORDER BY line_no LIMIT 10000)
JOIN json_texts ON source = 'source_1' AND row_id = line_no
WHERE value IS NOT NULL
