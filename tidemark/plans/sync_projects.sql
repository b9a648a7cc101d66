WITH scoped AS (SELECT * FROM channels WHERE parent_id IN ('100000000000000001', '100000000000000002')),
reg AS (SELECT channel_id, arg_max(board_slug, ord) AS slug FROM board_registry
        WHERE channel_id IS NOT NULL AND channel_id <> '' GROUP BY channel_id),
active AS (SELECT board_slug FROM (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> '') WHERE snap_seq = 1
    UNION SELECT board_slug FROM snapshot_tasks WHERE snap_seq = 1 AND board_slug IS NOT NULL AND board_slug <> ''),
s AS (SELECT c.*, coalesce(r.slug, CASE WHEN c.name IN (SELECT board_slug FROM active) THEN c.name END) AS slug
      FROM scoped c LEFT JOIN reg r ON r.channel_id = c.channel_id)
SELECT s.channel_id AS discord_channel_id, s.name AS Name, coalesce(s.topic, '') AS discord_topic,
       coalesce(s.slug, m.kanban_board_slug) AS kanban_board_slug, m.kanban_task_ids,
       CASE WHEN s.parent_id = '100000000000000002' THEN 'Cancelled' WHEN s.slug IS NOT NULL THEN 'In progress' ELSE 'Backlog' END AS status,
       s.parent_id = '100000000000000002' AS discord_archived, s.parent_id AS discord_category_id, m.last_discord_edit, m.notes
FROM s LEFT JOIN mirror_projects m ON m.discord_channel_id = s.channel_id
