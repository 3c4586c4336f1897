-- The certificates of source 2's keyed records.
-- uses: records_2
SELECT row_id, place::INT AS cert_no, linkedin_id,
    json_value(c, '$.title') ->> '$' AS title,
    json_value(c, '$.subtitle') ->> '$' AS issuing_org,
    json_value(c, '$.credential_id') ->> '$' AS credential_id,
    json_value(c, '$.meta') ->> '$' AS meta
FROM records_2, unnest(json_extract(doc, '$.certifications[*]')) WITH ORDINALITY AS listed(c, place)
WHERE linkedin_id IS NOT NULL
