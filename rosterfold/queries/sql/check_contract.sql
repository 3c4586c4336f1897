-- uses: records_2
WITH flat AS (
    SELECT 'profile_updates' AS table_name, linkedin_id, last_updated, source_system FROM profile_updates
    UNION ALL
    SELECT 'people_snapshots', linkedin_id, last_updated, source_system FROM people_snapshots
)
SELECT 'raw_source_2' AS table_name, field, rule, count(doc) AS checked, count(doc) FILTER (
    NOT regexp_matches(coalesce(json_extract(doc, field)::VARCHAR, 'null'), allowed)
) AS violations
FROM (
    SELECT unnest(fields) AS field, rule, allowed FROM (VALUES
        (['linkedin_id', 'linkedin_num_id', 'name'], 'required', '^[^n]'),
        (['linkedin_id', 'name', 'position'], 'type', '^(null|")'),
        (['connections', 'followers'], 'type', '^(null|-?\d+)$'),
        (['experience', 'education', 'certifications'], 'type', '^(null|\[)')
    ) AS rules(fields, rule, allowed)
)
LEFT JOIN records_2 ON true
GROUP BY ALL
UNION ALL
SELECT table_name, field, rule, count(source_system), count(source_system) FILTER (CASE field
    WHEN 'linkedin_id' THEN linkedin_id IS NULL
    WHEN 'last_updated' THEN last_updated IS NULL
    ELSE source_system NOT IN ('source_1', 'source_2')
END)
FROM (
    SELECT unnest(['profile_updates', 'people_snapshots']) AS table_name, *
    FROM (VALUES ('linkedin_id', 'required'), ('last_updated', 'required'), ('source_system', 'enum'))
        AS rules(field, rule)
)
LEFT JOIN flat USING (table_name)
GROUP BY ALL
