-- uses: calendar, members, previous_members
WITH totals AS (
    SELECT snapshot_id,
        (SELECT count(*) FROM members WHERE members.snapshot_id = calendar.snapshot_id) AS people,
        count(linkedin_id) AS previous_people, count(*) FILTER (is_lost) AS lost
    FROM calendar LEFT JOIN previous_members USING (snapshot_id)
    WHERE previous_id IS NOT NULL
    GROUP BY calendar.snapshot_id
), segments AS (
    SELECT snapshot_id, worst_dimension, worst_segment, count(*) AS segment_people,
        count(*) FILTER (is_lost) AS segment_lost
    FROM previous_members UNPIVOT (worst_segment FOR worst_dimension IN (country_code, source_system))
    GROUP BY ALL
)
SELECT * EXCLUDE (excess), CASE
    WHEN 10 * people >= 9 * previous_people THEN 'stable'
    WHEN 5 * excess >= lost * previous_people THEN 'bad_export'
    ELSE 'likely_legitimate'
END AS verdict
FROM (
    SELECT *, segment_lost * previous_people - segment_people * lost AS excess
    FROM totals LEFT JOIN segments USING (snapshot_id)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_id ORDER BY excess DESC, worst_dimension, worst_segment
)
