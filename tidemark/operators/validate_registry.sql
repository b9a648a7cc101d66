SELECT board_slug, channel_id, required,
       channel_id IN (SELECT channel_id FROM channels) AS ok,
       CASE WHEN channel_id NOT IN (SELECT channel_id FROM channels) THEN 'channel_not_found' END AS error
FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''
