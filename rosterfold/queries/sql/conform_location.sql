-- uses: people
SELECT source_system, row_id, linkedin_id, display_string, country, region, locality, country_code,
    location_ids
FROM people
WHERE linkedin_id IS NOT NULL
