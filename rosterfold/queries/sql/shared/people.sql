-- Every raw row of both sources in one flat shape, keyless ones included.
-- uses: records_2
WITH texts AS (
    SELECT row_id, linkedin_id,
        json_value(doc, '$.id') ->> '$' AS source_id,
        json_value(doc, '$.linkedin_num_id') ->> '$' AS raw_number,
        json_value(doc, '$.name') ->> '$' AS raw_name,
        regexp_replace(raw_name, '[ \t\n\f\r]+', ' ', 'g') AS full_name,
        json_value(doc, '$.first_name') ->> '$' AS first_name,
        json_value(doc, '$.last_name') ->> '$' AS last_name,
        json_value(doc, '$.position') ->> '$' AS headline,
        json_value(doc, '$.about') ->> '$' AS about,
        json_value(doc, '$.location') ->> '$' AS display_string,
        json_value(doc, '$.city') ->> '$' AS locality,
        json_value(doc, '$.country_code') ->> '$' AS country_code,
        raw_number AS number,
        json_value(doc, '$.connections') ->> '$' AS connections,
        json_value(doc, '$.followers') ->> '$' AS followers
    FROM records_2
), both_sources AS (
    SELECT 'source_1' AS source_system, line_no AS row_id, linkedinid AS linkedin_id,
        id AS source_id, linkedinnumid AS number, fullname AS full_name, firstname AS first_name,
        lastname AS last_name, headline, about, lastupdated AS last_updated,
        location AS display_string, locationdetails.country.name AS country,
        locationdetails.region.name AS region, locationdetails.locality.name AS locality,
        locationidlist AS location_ids, linkedinconnections AS connections,
        linkedinfollowers AS followers, skills,
        {
            likely_to_explore: computed_likelytoexplore,
            recently_left_company: computed_recentlyleftcompany,
            potential_to_leave: computed_potentialtoleave,
            prior_backed_founder: computed_priorbackedfounder,
            unicorn_early_engineer: computed_unicornearlyengineer,
            big_tech_alum_private: computed_bigtechalumprivate,
            big_tech_alum_public: computed_bigtechalumpublic
        } AS computed_signals
    FROM raw_source_1
    UNION ALL BY NAME
    SELECT 'source_2' AS source_system, TIMESTAMPTZ '2026-02-05 12:00:00+00' AS last_updated,
        * EXCLUDE (full_name, first_name, last_name, number, connections, followers),
        regexp_replace(
            COLUMNS(['full_name', 'first_name', 'last_name']),
            '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
        ),
        try_cast(regexp_extract(
            COLUMNS(['number', 'connections', 'followers']), '^ *([+-]?[0-9]+) *$', 1
        ) AS BIGINT)
    FROM texts
)
SELECT * REPLACE (coalesce(location_ids, []) AS location_ids, coalesce(skills, []) AS skills),
    list_filter([
        if(linkedin_id IS NULL, {field: 'linkedin_id', error: 'NULL_VALUE', raw_value: ''}, NULL),
        if(last_updated IS NULL, {field: 'last_updated', error: 'NULL_VALUE', raw_value: ''}, NULL),
        if(regexp_matches(raw_name, '[ \t\n\f\r]{2}'),
            {field: 'full_name', error: 'EXTRA_WHITESPACE', raw_value: raw_name}, NULL)
    ], lambda e: e IS NOT NULL) AS errors
FROM both_sources
