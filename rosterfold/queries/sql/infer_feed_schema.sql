-- uses: feed_records, kinds
WITH RECURSIVE walk AS (
    SELECT source, NULL::VARCHAR AS path, value FROM feed_records
    UNION ALL
    SELECT source, if(json_type(inside) = 'ARRAY', prefix || '[]', concat_ws('.', prefix, child.key)),
        child.value
    FROM (
        SELECT source, path AS prefix, value AS inside
        FROM walk WHERE json_type(value) IN ('ARRAY', 'OBJECT')
    ), json_each(inside) AS child
), found AS (
    SELECT source, path, count(*) AS occurrences, count(*) FILTER (kind = 'NoneType') AS null_count,
        list(DISTINCT kind ORDER BY kind) FILTER (kind <> 'NoneType') AS seen
    FROM walk
    JOIN kinds ON type = json_type(value) AND fits = (try_cast(concat(value) AS BIGINT) IS NOT NULL)
    WHERE path IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (seen), CASE
    WHEN seen IS NULL THEN 'unknown'
    WHEN len(seen) = 1 OR seen = ['float', 'int'] THEN seen[1]
    ELSE 'conflict'
END AS inferred_type
FROM found
