-- Source 2's files; docs lists the records of a good file and is null for a bad one.
-- uses: json_texts
SELECT file_path, delivery_date, CASE
    WHEN json_type(value) = 'OBJECT' THEN [value]
    WHEN json_type(value) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(value, '$[*]'))
        THEN json_extract(value, '$[*]')
END AS docs
FROM source_2_files JOIN json_texts USING (file_path)
