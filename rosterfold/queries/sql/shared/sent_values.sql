-- One row per ranked update and field that it sends.
-- uses: ranked_updates
SELECT update_id, linkedin_id, source_system, last_updated, standing, field_no, field, value
FROM ranked_updates, LATERAL (VALUES
    (1, 'full_name', full_name), (2, 'headline', headline), (3, 'about', about),
    (4, 'location_display', location_display), (5, 'connections', connections::VARCHAR),
    (6, 'followers', followers::VARCHAR)
) AS sent(field_no, field, value)
WHERE value IS NOT NULL
