WITH reg AS (SELECT board_slug, channel_id FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''),
active AS (SELECT snap_seq, board_slug FROM (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> '')
           UNION SELECT snap_seq, board_slug FROM snapshot_tasks WHERE board_slug IS NOT NULL AND board_slug <> ''),
named AS (SELECT a.snap_seq, a.board_slug, min(p.discord_channel_id) AS channel_id
          FROM active a JOIN mirror_projects p ON p.Name = a.board_slug
          WHERE a.board_slug NOT IN (SELECT board_slug FROM reg) GROUP BY ALL)
SELECT t.snap_seq, t.shard_id, t.task_id, t.board_slug,
       coalesce(r.channel_id, n.channel_id) IS NOT NULL AS mapped,
       coalesce(r.channel_id, n.channel_id) AS parent_project
FROM snapshot_tasks t LEFT JOIN reg r ON r.board_slug = t.board_slug
LEFT JOIN named n ON n.snap_seq = t.snap_seq AND n.board_slug = t.board_slug
