-- uses: json_texts, field_profiles, quality_issues
SELECT source, coalesce(COLUMNS('records|skipped_lines|_fields'), 0), avg_completeness,
    coalesce(COLUMNS('issues'), 0)
FROM unnest(['source_1', 'source_2']) AS sources(source)
LEFT JOIN (
    SELECT source, count(*) FILTER (json_type(value) = 'OBJECT') AS records,
        count(*) - records AS skipped_lines
    FROM json_texts GROUP BY source
) USING (source)
LEFT JOIN (
    SELECT source, count(*) AS top_level_fields,
        count(*) FILTER (present_rate = 1 AND completeness = 1) AS complete_fields,
        avg(completeness) AS avg_completeness
    FROM field_profiles WHERE NOT contains(path, '.') GROUP BY source
) USING (source)
LEFT JOIN (
    SELECT source, count(*) AS issues, count(*) FILTER (severity = 'HIGH') AS high_issues
    FROM quality_issues GROUP BY source
) USING (source)
