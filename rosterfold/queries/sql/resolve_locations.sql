-- uses: people
WITH places AS (SELECT * FROM people WHERE country IS NOT NULL), meanings AS (
    SELECT lower(trim(display_string, ' ')) AS text, country, region, locality,
        'display' AS matched_by, count(*) AS votes
    FROM places GROUP BY ALL
    UNION ALL
    SELECT lower(trim(locality, ' ')) AS text, *, 'locality', 0
    FROM (SELECT DISTINCT country, region, locality FROM places)
    QUALIFY count(*) OVER (PARTITION BY text) = 1
)
SELECT row_no, city, country, region, locality, matched_by
FROM (
    SELECT row_id AS row_no, locality AS city
    FROM people WHERE source_system = 'source_2' AND linkedin_id IS NOT NULL
)
LEFT JOIN meanings ON text = nullif(lower(trim(city, ' ')), '')
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_no ORDER BY matched_by, votes DESC, country, region NULLS LAST, locality NULLS LAST
)
