-- uses: three_sources
WITH counting AS (
    SELECT three_sources.*, ifnull(loaded_at, last_updated) AS seen_at
    FROM three_sources
    LEFT JOIN raw_source_2 ON row_no = if(source_system = 'source_2', row_id, NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY linkedin_id, source_system ORDER BY seen_at DESC NULLS LAST, row_id DESC
    )
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY linkedin_id ORDER BY seen_at DESC NULLS LAST, source_system
    ) AS place
    FROM counting
)
SELECT linkedin_id, md5(linkedin_id) AS canonical_id,
    arg_min(
        COLUMNS(['full_name', 'headline', 'about', 'locality', 'country_code']), place
    ),
    arg_min(connections, place) AS connections,
    list(source_system ORDER BY source_system) AS source_systems
FROM ranked
GROUP BY linkedin_id
