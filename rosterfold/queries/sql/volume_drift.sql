-- uses: calendar
WITH counts AS (
    SELECT snapshot_id, source_system, (
        SELECT count(*) FROM people_snapshots AS p
        WHERE p.snapshot_id = calendar.snapshot_id
            AND p.source_system = coalesce(sources.source_system, p.source_system)
    ) AS row_count
    FROM calendar, (SELECT source_system FROM people_snapshots UNION SELECT NULL) AS sources
)
SELECT *, lag(row_count) OVER (PARTITION BY source_system ORDER BY snapshot_id) AS previous_count,
    100 * (row_count - previous_count) / nullif(previous_count, 0) AS pct_change,
    coalesce(10 * abs(row_count - previous_count) > previous_count, false) AS flagged
FROM counts
