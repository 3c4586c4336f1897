-- uses: newest_of_three
SELECT linkedin_id, md5(linkedin_id) AS canonical_id,
    arg_min(COLUMNS(['full_name', 'headline', 'about', 'locality', 'country_code']), source_system),
    any_value(connections ORDER BY last_updated DESC NULLS LAST, source_system) AS connections,
    list(source_system ORDER BY source_system) AS source_systems
FROM newest_of_three
GROUP BY linkedin_id
