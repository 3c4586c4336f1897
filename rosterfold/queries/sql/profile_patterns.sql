-- uses: path_values
SELECT source, path,
    (row_number() OVER (PARTITION BY source, path ORDER BY occurrences DESC, pattern))::INT AS pattern_rank,
    pattern, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY source, path) AS share
FROM (
    SELECT source, path, count(*) AS occurrences,
        regexp_replace(translate(text, '012345678', '999999999'), '[\pL\pM]+', 'A', 'g') AS pattern
    FROM path_values
    WHERE kind = 'str' AND size > 0
    GROUP BY ALL
)
QUALIFY pattern_rank <= 5
