-- uses: people, jobs, keywords
WITH titles AS (
    SELECT linkedin_id, first(title ORDER BY start_date DESC, title) AS recent_title,
        first(title ORDER BY coalesce(end_date, DATE '2026-02-05') - start_date DESC, title)
            AS longest_title
    FROM jobs
    WHERE title IS NOT NULL AND start_date IS NOT NULL
    GROUP BY linkedin_id
)
SELECT linkedin_id, recent_title, coalesce(arg_min(r.label, r.precedence), 'Other') AS recent_portfolio,
    longest_title, coalesce(arg_min(l.label, l.precedence), 'Other') AS longest_portfolio
FROM (SELECT DISTINCT linkedin_id FROM people WHERE linkedin_id IS NOT NULL)
LEFT JOIN titles USING (linkedin_id)
LEFT JOIN keywords AS r ON contains(lower(recent_title), r.keyword)
LEFT JOIN keywords AS l ON contains(lower(longest_title), l.keyword)
GROUP BY ALL
