WITH reg AS (SELECT board_slug, channel_id FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''),
active AS (SELECT board_slug FROM (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> '') WHERE snap_seq = 1
    UNION SELECT board_slug FROM snapshot_tasks WHERE snap_seq = 1 AND board_slug IS NOT NULL AND board_slug <> '')
SELECT board_slug, channel_id, 'registry' AS source FROM reg
UNION ALL
SELECT a.board_slug, min(p.discord_channel_id), 'name'
FROM active a JOIN mirror_projects p ON p.Name = a.board_slug
WHERE a.board_slug NOT IN (SELECT board_slug FROM reg)
GROUP BY a.board_slug
