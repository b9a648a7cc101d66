WITH reg AS (SELECT channel_id, arg_max(board_slug, ord) AS slug FROM board_registry
             WHERE channel_id IS NOT NULL AND channel_id <> '' GROUP BY channel_id),
active AS (SELECT board_slug FROM (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> '') WHERE snap_seq = 1
    UNION SELECT board_slug FROM snapshot_tasks WHERE snap_seq = 1 AND board_slug IS NOT NULL AND board_slug <> '')
SELECT c.channel_id, coalesce(r.slug, CASE WHEN c.name IN (SELECT board_slug FROM active) THEN c.name END) AS slug
FROM channels c LEFT JOIN reg r ON r.channel_id = c.channel_id
