-- The profile of every path. Shares are rounded half up in integer arithmetic.
-- uses: feed_records, path_values
SELECT source, path, count(*) AS present,
    (20000 * present + records) // (2 * records) / 10000 AS present_rate,
    (20000 * count(*) FILTER (kind = 'NoneType') + present) // (2 * present) / 10000 AS null_rate,
    (20000 * count(*) FILTER (size = 0) + present) // (2 * present) / 10000 AS empty_rate,
    (20000 * count(*) FILTER (kind <> 'NoneType' AND size IS DISTINCT FROM 0) + present)
        // (2 * present) / 10000 AS completeness,
    min(length) AS min_length, max(length) AS max_length,
    (200 * sum(length) + count(length)) // (2 * count(length)) / 100 AS avg_length,
    min(number) AS min_number, max(number) AS max_number,
    round(favg(number)::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_number,
    list(DISTINCT kind) AS kinds, records
FROM path_values
JOIN (SELECT source, count(*) AS records FROM feed_records GROUP BY source) USING (source)
GROUP BY source, path, records
