-- uses: sync_actions
SELECT * FROM sync_actions WHERE action IN ('insert', 'update')
