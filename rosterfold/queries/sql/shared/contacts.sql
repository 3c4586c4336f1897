-- Source 3's rows, typed, with the key of those that have one.
SELECT *, nullif(lower(regexp_extract(profile_url, '/in/([^/?# ]*)', 1)), '') AS linkedin_id,
    nullif(trim(given_name, ' '), '') AS first_name, nullif(trim(family_name, ' '), '') AS last_name,
    nullif(concat_ws(' ', first_name, last_name), '') AS full_name,
    try_cast(regexp_extract(member_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS number,
    try_cast(regexp_extract(network_size, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS connections,
    try_cast(CASE
        WHEN refreshed_at SIMILAR TO '\d{4}-\d\d-\d\d' THEN refreshed_at || 'T00:00:00Z'
        WHEN refreshed_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)'
            THEN refreshed_at
    END AS TIMESTAMPTZ) AS last_updated
FROM raw_source_3
