-- uses: sync_actions
SELECT * REPLACE (CASE action
    WHEN 'unchanged' THEN last_synced_at
    WHEN 'delete' THEN NULL
    ELSE TIMESTAMPTZ '2026-02-05 12:00:00+00'
END AS last_synced_at)
FROM sync_actions
