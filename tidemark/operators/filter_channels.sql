SELECT 'sync' AS scope, channel_id, name FROM channels WHERE parent_id IN ('100000000000000001', '100000000000000002')
UNION ALL SELECT 'provision', channel_id, name FROM channels WHERE parent_id = '100000000000000001'
UNION ALL SELECT 'seed', channel_id, name FROM channels WHERE type = 0
