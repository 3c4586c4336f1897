-- uses: path_values
SELECT source, path, sum(n)::BIGINT AS value_count, count(*) AS distinct_values,
    count(*) FILTER (n > 1) AS repeated_values, max(n) AS top_count
FROM (
    SELECT source, path, count(*) AS n
    FROM path_values
    WHERE kind IN ('str', 'int', 'float', 'bool')
    GROUP BY source, path, kind = 'str', if(kind = 'float', regexp_replace(text, '\.0$', ''), text)
)
GROUP BY ALL
