-- Each snapshot's people, described by their last row.
SELECT *, struct_pack(
    full_name, headline, about, location_display, country_code, company_name, connections, followers
) AS content
FROM people_snapshots
WHERE linkedin_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_id, linkedin_id)
