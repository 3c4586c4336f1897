WITH RECURSIVE announced AS (
    SELECT snapshot_id, snapshot_date, approved, row_number() OVER (ORDER BY snapshot_id) AS place,
        count(row_id) AS n,
        1000 * (n - count(linkedin_id)) < n AND 100 * (n - count(full_name)) < n
            AND count(linkedin_id) = count(DISTINCT linkedin_id) AS is_sound
    FROM snapshot_catalog LEFT JOIN people_snapshots USING (snapshot_id)
    GROUP BY snapshot_id, snapshot_date, approved
), serving AS (
    SELECT 0::BIGINT AS place, NULL::VARCHAR AS id, NULL::BIGINT AS size
    UNION ALL
    SELECT place, if(passes, snapshot_id, id), if(passes, n, size)
    FROM (
        SELECT announced.*, id, size,
            is_sound AND (id IS NULL OR 10 * abs(n - size) <= size OR approved) AS passes
        FROM serving JOIN announced ON announced.place = serving.place + 1
    )
)
SELECT snapshot_id, snapshot_date, n AS row_count, was.id AS baseline_id,
    CASE WHEN now.id = snapshot_id THEN 'promoted' WHEN is_sound THEN 'pending' ELSE 'failed' END
        AS validation_status,
    coalesce(now.id = snapshot_id AND 10 * abs(n - was.size) > was.size, false) AS high_delta,
    now.id AS serving_id,
    snapshot_id IN (SELECT DISTINCT id FROM serving WHERE id IS NOT NULL ORDER BY id DESC LIMIT 4)
        AS retained
FROM announced
JOIN serving AS now ON now.place = announced.place
JOIN serving AS was ON was.place = announced.place - 1
