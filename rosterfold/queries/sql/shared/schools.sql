-- The schools of both sources' keyed records.
-- uses: records_2
SELECT 'source_1' AS source_system, line_no AS row_id, place::INT AS school_no,
    linkedinid AS linkedin_id,
    md5(concat(s.name, s.subject, strftime(timezone('UTC', s.startdate), '%Y-%m-%d %H:%M:%S+00')))
        AS education_id,
    s.name AS institution_name, NULL::VARCHAR AS degree, s.subject AS field_of_study,
    timezone('UTC', s.startdate)::DATE AS start_date, timezone('UTC', s.enddate)::DATE AS end_date
FROM raw_source_1, unnest(educationlist) WITH ORDINALITY AS listed(s, place)
WHERE linkedinid IS NOT NULL
UNION ALL BY NAME
SELECT 'source_2' AS source_system, row_id, place::INT AS school_no, linkedin_id,
    json_value(s, '$.title') ->> '$' AS institution_name,
    json_value(s, '$.degree') ->> '$' AS degree,
    json_value(s, '$.field') ->> '$' AS field_of_study,
    md5(concat(institution_name, degree)) AS education_id
FROM records_2, unnest(json_extract(doc, '$.education[*]')) WITH ORDINALITY AS listed(s, place)
WHERE linkedin_id IS NOT NULL
