WITH cand AS (
    SELECT * FROM channels
    WHERE parent_id = '100000000000000001'
      AND name NOT IN (SELECT board_slug FROM board_registry)
      AND channel_id NOT IN (SELECT channel_id FROM board_registry WHERE channel_id IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ord) AS rn FROM cand)
SELECT name AS board_slug, channel_id, false AS required, ord FROM ranked WHERE rn = 1
