-- What add_content_hash reports, apart from the hash.
SELECT row_id, min(row_id) OVER same AS first_row_id, count(*) OVER same AS same_content_rows
FROM people_snapshots
WINDOW same AS (
    PARTITION BY full_name, headline, about, location_display, country_code, company_name,
        connections, followers
)
