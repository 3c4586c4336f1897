-- uses: staged, canonical
SELECT linkedin_id, one.row_id AS line_no, two.row_id AS row_no,
    records - len(source_systems) AS dropped_records, full_name, headline, connections, followers,
    source_systems, primary_portfolio, years_of_experience
FROM canonical
JOIN (SELECT linkedin_id, count(*) AS records FROM staged GROUP BY ALL) USING (linkedin_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY linkedin_id ORDER BY one.last_updated DESC NULLS LAST, line_no DESC, row_no DESC
)
