-- The staged rows in the shared nested schema.
-- uses: staged
SELECT row_id, linkedin_id,
    struct_pack(full_name, first_name, last_name, headline, about) AS identity,
    [struct_pack(source_system, full_name, headline, about, last_updated)] AS identity_sources,
    struct_pack(display_string, country, region, locality, country_code, location_ids) AS location,
    struct_pack(connections, followers, metrics_as_of := last_updated) AS social_metrics,
    experience, education, certifications, skills, computed_signals, source_id, source_system,
    last_updated, errors AS normalization_errors
FROM staged
