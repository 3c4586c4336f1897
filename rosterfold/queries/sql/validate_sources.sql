-- uses: records_2
SELECT 'source_1' AS source, count(*) AS total_rows,
    total_rows - count(linkedinid) AS missing_linkedin_id, total_rows - count(fullname) AS missing_name,
    total_rows - count(lastupdated) AS missing_last_updated,
    total_rows - count(experiencelist) AS missing_experience
FROM raw_source_1
UNION ALL
SELECT 'source_2', count(*) AS total, total - count(linkedin_id),
    total - count(json_value(doc, '$.name')), NULL, total - count(doc ->> 'experience')
FROM records_2
