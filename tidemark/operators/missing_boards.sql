SELECT channel_id, name AS slug FROM channels
WHERE parent_id = '100000000000000001' AND name NOT IN (SELECT DISTINCT board_slug FROM board_tasks)
