WITH served AS (
    SELECT as_of, first(snapshot_id ORDER BY promoted_at DESC, snapshot_id DESC) AS snapshot_id
    FROM unnest(['2024-10-01 00:00:00+00', '2026-02-05 12:00:00+00']::TIMESTAMPTZ[]) AS times(as_of)
    JOIN snapshot_catalog ON promoted_at <= as_of AND coalesce(rolled_back_at > as_of, true)
    GROUP BY as_of
)
SELECT as_of, row_id, snapshot_id, linkedin_id, full_name, headline, about, location_display,
    country_code, company_name, connections, followers
FROM served JOIN people_snapshots USING (snapshot_id)
