-- The values whose quantiles profile_quantiles_approx estimates.
-- uses: path_values
SELECT source, path, if(number IS NULL, 'length', 'number') AS measure,
    list_sort(list(coalesce(number, length))) AS amounts
FROM path_values
WHERE coalesce(number, length) IS NOT NULL
GROUP BY ALL
