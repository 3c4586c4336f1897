-- uses: previous_members
SELECT snapshot_id, source_system,
    (row_number() OVER (together ORDER BY md5(linkedin_id)))::INT AS sample_no,
    linkedin_id, full_name, country_code, count(*) OVER together AS lost
FROM previous_members
WHERE is_lost
WINDOW together AS (PARTITION BY snapshot_id, source_system)
QUALIFY sample_no <= 20
