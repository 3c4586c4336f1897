-- What sync_remote_store reports when the store accepts everything, apart from the batches.
-- uses: sync_actions
SELECT doc_id, action, 1 AS attempts, NULL AS error, 'written' AS status
FROM sync_actions
WHERE action <> 'unchanged'
