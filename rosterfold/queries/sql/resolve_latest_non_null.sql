-- uses: ranked_updates
SELECT linkedin_id,
    arg_min(COLUMNS('full_name|headline|about|location_display|connections|followers'), standing),
    arg_min(source_system, standing) FILTER (headline IS NOT NULL) AS headline_source,
    max(last_updated) FILTER (headline IS NOT NULL) AS headline_as_of,
    max(last_updated) AS last_updated,
    list(DISTINCT source_system ORDER BY source_system) AS source_systems
FROM ranked_updates
GROUP BY linkedin_id
