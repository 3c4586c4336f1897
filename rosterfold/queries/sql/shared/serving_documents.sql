-- The flat documents made of the canonical records.
-- uses: canonical
SELECT linkedin_id AS doc_id, linkedin_id, full_name, first_name, last_name, headline, about,
    display_string AS location_display, one.country AS location_country,
    two.country_code AS location_country_code, connections, followers, primary_portfolio,
    years_of_experience, to_json(experience)::VARCHAR AS experience_json,
    to_json(education)::VARCHAR AS education_json,
    to_json(certifications)::VARCHAR AS certifications_json, skills,
    one.computed_signals.likely_to_explore AS computed_likely_to_explore,
    one.computed_signals.potential_to_leave AS computed_potential_to_leave, source_systems,
    greatest(one.last_updated, TIMESTAMPTZ '2026-02-05 12:00:00+00') AS last_modified_at,
    md5(concat(
        full_name, headline, about, display_string, ifnull(connections, 0), ifnull(followers, 0),
        primary_portfolio, regexp_replace(printf('%.1f', ifnull(years_of_experience, 0)), '\.0$', ''),
        experience_json, education_json, certifications_json, array_to_string(skills, ',')
    )) AS sync_hash
FROM canonical
