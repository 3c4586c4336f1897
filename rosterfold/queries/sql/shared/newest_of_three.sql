-- Each person's newest record in each of the three sources. Source 2's is its last row.
-- uses: three_sources
SELECT * FROM three_sources
QUALIFY 1 = row_number() OVER (
    PARTITION BY linkedin_id, source_system ORDER BY last_updated DESC NULLS LAST, row_id DESC
)
