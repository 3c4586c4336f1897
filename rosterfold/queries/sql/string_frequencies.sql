-- The exact counts that frequent_values_approx estimates.
-- uses: path_values
SELECT source, path, text, count(*) AS occurrences,
    (sum(occurrences) OVER (PARTITION BY source, path))::BIGINT AS string_count
FROM path_values
WHERE kind = 'str'
GROUP BY source, path, text
