SELECT board_slug, channel_id, required, ord = max(ord) OVER (PARTITION BY channel_id) AS inverse_winner
FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''
