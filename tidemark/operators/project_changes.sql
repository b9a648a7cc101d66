WITH reg AS (SELECT channel_id, arg_max(board_slug, ord) AS slug FROM board_registry
             WHERE channel_id IS NOT NULL AND channel_id <> '' GROUP BY channel_id)
SELECT c.channel_id AS discord_channel_id, c.name AS Name, coalesce(c.topic, '') AS discord_topic,
       c.parent_id AS discord_category_id, c.parent_id = '100000000000000002' AS discord_archived,
       CASE WHEN c.parent_id = '100000000000000002' THEN 'Cancelled' WHEN r.slug IS NOT NULL THEN 'In progress' ELSE 'Backlog' END AS status,
       r.slug AS kanban_board_slug
FROM channels c LEFT JOIN reg r ON r.channel_id = c.channel_id
WHERE c.parent_id IN ('100000000000000001', '100000000000000002')
