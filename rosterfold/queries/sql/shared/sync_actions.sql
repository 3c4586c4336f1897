-- Every document that is wanted or served, with what a sync does to it.
-- uses: members
SELECT doc_id, CASE
        WHEN served IS NULL THEN 'insert'
        WHEN content IS NULL THEN 'delete'
        WHEN content IS DISTINCT FROM served THEN 'update'
        ELSE 'unchanged'
    END AS action,
    content.*, last_synced_at
FROM (
    SELECT linkedin_id AS doc_id, content FROM members
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM people_snapshots)
)
FULL JOIN (
    SELECT doc_id, last_synced_at, struct_pack(*COLUMNS(* EXCLUDE (doc_id, last_synced_at))) AS served
    FROM served_documents
) USING (doc_id)
