-- Every value of both feeds down to four keys, entering arrays through a first object.
-- uses: feed_records, kinds
WITH RECURSIVE walk AS (
    SELECT source, row_id, NULL::VARCHAR AS path, value, 0 AS depth FROM feed_records
    UNION ALL
    SELECT source, row_id, concat_ws('.', prefix, field.key), field.value, depth + 1
    FROM (
        SELECT source, row_id, depth,
            if(json_type(value) = 'ARRAY', path || '[]', path) AS prefix,
            if(json_type(value) = 'ARRAY', json_extract(value, '$[0]'), value) AS inside
        FROM walk
        WHERE depth < 4 AND json_type(inside) = 'OBJECT'
    ), json_each(inside) AS field
)
SELECT source, row_id, path, value, kind, value ->> '$' AS text,
    CASE kind
        WHEN 'str' THEN length(text)
        WHEN 'list' THEN json_array_length(value)::BIGINT
        WHEN 'dict' THEN len(json_keys(value))
    END AS size,
    if(kind <> 'dict' AND size > 0, size, NULL) AS length,
    if(kind IN ('int', 'float'), try_cast(text AS DOUBLE), NULL) AS number
FROM walk
JOIN kinds ON type = json_type(value) AND fits = (try_cast(concat(value) AS BIGINT) IS NOT NULL)
WHERE depth > 0
