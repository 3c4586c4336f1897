-- uses: people, canonical
SELECT e.field, e.error, count(*) FILTER (person IS NULL) AS tagged_rows, count(person) AS occurrences,
    count(DISTINCT person) AS people
FROM (
    SELECT NULL AS person, unnest(errors) AS e FROM people
    UNION ALL SELECT linkedin_id, unnest(errors) FROM canonical
)
GROUP BY ALL
