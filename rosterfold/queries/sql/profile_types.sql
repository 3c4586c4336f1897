-- uses: path_values
SELECT source, path, kind AS type_name, count(*) AS occurrences,
    occurrences / sum(occurrences) OVER (PARTITION BY source, path) AS share
FROM path_values
GROUP BY source, path, kind
