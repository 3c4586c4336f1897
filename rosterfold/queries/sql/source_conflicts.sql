-- uses: people
WITH latest AS (
    SELECT source_system, linkedin_id, to_json(people) AS person FROM people
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source_system, linkedin_id)
), compared AS (
    SELECT field, a.linkedin_id, a.person ->> field AS one, b.person ->> field AS two
    FROM unnest([
        'full_name', 'first_name', 'last_name', 'headline', 'about', 'display_string', 'locality',
        'connections', 'followers'
    ]) AS fields(field)
    LEFT JOIN (
        latest AS a JOIN latest AS b ON a.linkedin_id = b.linkedin_id AND a.source_system < b.source_system
    ) ON true
)
SELECT field, count(linkedin_id) FILTER (one IS NULL AND two IS NULL) AS both_null,
    count(one) FILTER (two IS NULL) AS only_source_1, count(two) FILTER (one IS NULL) AS only_source_2,
    count(*) FILTER (one = two) AS agree, count(*) FILTER (one <> two) AS conflict
FROM compared
GROUP BY field
