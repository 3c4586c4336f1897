-- uses: people
WITH tallies AS (
    SELECT candidate, value, count(*) FILTER (source_system = 'source_1') AS lefts,
        count(*) FILTER (source_system = 'source_2') AS rights
    FROM people, LATERAL (VALUES
        ('id', source_id), ('slug', linkedin_id), ('slug_folded', lower(trim(linkedin_id, ' '))),
        ('number', coalesce(raw_number, number::VARCHAR)), ('name', coalesce(raw_name, full_name))
    ) AS offered(candidate, value)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT candidate, count(*) FILTER (rights = 0) AS left_only, count(*) FILTER (lefts = 0) AS right_only,
    count(*) FILTER (lefts * rights > 0) AS shared,
    coalesce(sum(lefts * rights), 0)::BIGINT AS matched_pairs
FROM unnest(['id', 'slug', 'slug_folded', 'number', 'name']) AS candidates(candidate)
LEFT JOIN tallies USING (candidate)
GROUP BY candidate
