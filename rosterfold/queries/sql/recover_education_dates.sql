-- uses: records_2
WITH years AS (
    SELECT row_id AS row_no, place::INT AS school_no, linkedin_id,
        json_value(s, '$.title') ->> '$' AS institution_name,
        [json_value(s, '$.start_year') ->> '$', json_value(s, '$.end_year') ->> '$'] AS given,
        list_transform(given, lambda text: try_strptime(
            regexp_extract(text, '^ *([1-9]\d{3}(-\d\d)?) *$', 1), ['%Y', '%Y-%m']
        )::DATE) AS dates
    FROM records_2, unnest(json_extract(doc, '$.education[*]')) WITH ORDINALITY AS listed(s, place)
    WHERE linkedin_id IS NOT NULL
)
SELECT * EXCLUDE (given, dates), dates[1] AS start_date, dates[2] AS end_date,
    (list_count(given) - list_count(dates))::INT AS unreadable
FROM years
