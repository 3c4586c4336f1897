-- uses: people, clusters
SELECT cluster_id, list(DISTINCT linkedin_id ORDER BY linkedin_id) AS slugs, count(*) AS records,
    list(DISTINCT source_system ORDER BY source_system) AS source_systems,
    any_value(
        COLUMNS(['full_name', 'headline', 'about', 'country_code'])
        ORDER BY source_system, last_updated DESC NULLS LAST, row_id DESC
    )
FROM people JOIN clusters USING (linkedin_id)
GROUP BY cluster_id
