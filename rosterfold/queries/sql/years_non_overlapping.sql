-- Cut each career at every start and end, and add up the pieces that some job covers.
-- uses: people, jobs
WITH periods AS (
    SELECT DISTINCT linkedin_id, start_date, coalesce(end_date, DATE '2026-02-05') AS end_date
    FROM jobs WHERE start_date IS NOT NULL
), pieces AS (
    SELECT linkedin_id, cut, lead(cut) OVER (PARTITION BY linkedin_id ORDER BY cut) - cut AS days,
        EXISTS (
            SELECT 1 FROM periods
            WHERE periods.linkedin_id = cuts.linkedin_id AND start_date <= cut AND cut < end_date
        ) AS covered
    FROM (SELECT DISTINCT linkedin_id, unnest([start_date, end_date]) AS cut FROM periods) AS cuts
)
SELECT linkedin_id, sum(covered::INT * coalesce(days, 0))::BIGINT AS days_employed,
    sum((covered AND NOT was_covered)::INT)::BIGINT AS spells,
    round(days_employed::DOUBLE / 365.25, 1) AS years_of_experience
FROM (SELECT DISTINCT linkedin_id FROM people WHERE linkedin_id IS NOT NULL)
LEFT JOIN (
    SELECT *, lag(covered, 1, false) OVER (PARTITION BY linkedin_id ORDER BY cut) AS was_covered
    FROM pieces
) USING (linkedin_id)
GROUP BY linkedin_id
