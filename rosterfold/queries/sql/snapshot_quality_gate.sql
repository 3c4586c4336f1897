SELECT snapshot_id, rule_id, severity, observed, passed,
    bool_and(passed) OVER (PARTITION BY snapshot_id) AS snapshot_passed
FROM (
    SELECT snapshot_id, count(*) AS n, lag(n) OVER (ORDER BY snapshot_id) AS previous,
        n - count(linkedin_id) AS keyless, n - count(full_name) AS nameless,
        count(linkedin_id) - count(DISTINCT linkedin_id) AS repeats
    FROM people_snapshots GROUP BY snapshot_id
), LATERAL (VALUES
    ('null_pk_check', 'CRITICAL', keyless / n, 1000 * keyless < n),
    ('record_count_stability', 'HIGH', n / previous, coalesce(10 * abs(n - previous) <= previous, true)),
    ('name_null_rate', NULL, nameless / n, 100 * nameless < n),
    ('unique_keys', NULL, repeats, repeats = 0)
) AS rules(rule_id, severity, observed, passed)
