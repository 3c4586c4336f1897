-- Source 2's job entries, with position_no 0, and the positions nested in them.
-- uses: records_2
WITH roles AS (
    SELECT row_id, job_no::INT AS job_no, place::INT - 1 AS position_no, linkedin_id,
        len(json_extract(entry, '$.positions[*]')) > 0 AS is_grouped,
        json_value(entry, '$.company') ->> '$' AS company_name,
        json_value(entry, '$.company_id') ->> '$' AS company_linkedin_id,
        json_value(role, '$.title') ->> '$' AS title,
        json_value(role, '$.start_date') ->> '$' AS start_date,
        json_value(role, '$.end_date') ->> '$' AS end_date,
        json_value(role, '$.location') ->> '$' AS location,
        json_value(role, '$.description') ->> '$' AS description
    FROM records_2,
        unnest(json_extract(doc, '$.experience[*]')) WITH ORDINALITY AS e(entry, job_no),
        unnest([entry] || json_extract(entry, '$.positions[*]')) WITH ORDINALITY AS r(role, place)
    WHERE linkedin_id IS NOT NULL
)
SELECT is_grouped, row_id, job_no, position_no, linkedin_id,
    md5(concat(coalesce(company_linkedin_id, company_name), title, start_date)) AS experience_id,
    company_name, company_linkedin_id, title,
    try_strptime(
        regexp_extract(COLUMNS(['start_date', 'end_date']), '^ *([A-Za-z]+ [0-9]{4}) *$', 1),
        ['%b %Y', '%B %Y']
    )::DATE,
    location, description, coalesce(end_date, 'Present') = 'Present' AS is_current,
    'source_2' AS source_system
FROM roles
