-- uses: canonical
SELECT linkedin_id, one.row_id AS line_no, row_no, full_name, headline, two.country_code, connections,
    followers, source_systems, len(experience) AS jobs
FROM canonical LEFT JOIN raw_source_2 ON row_no = two.row_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY linkedin_id
    ORDER BY one.last_updated DESC NULLS LAST, line_no DESC, loaded_at DESC, row_no DESC
)
