WITH reg AS (SELECT board_slug, channel_id FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''),
declared AS (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> ''),
active AS (SELECT snap_seq, board_slug FROM declared
           UNION SELECT snap_seq, board_slug FROM snapshot_tasks WHERE board_slug IS NOT NULL AND board_slug <> ''),
named AS (SELECT a.snap_seq, a.board_slug, min(p.discord_channel_id) AS channel_id
          FROM active a JOIN mirror_projects p ON p.Name = a.board_slug
          WHERE a.board_slug NOT IN (SELECT board_slug FROM reg) GROUP BY ALL),
dropped AS (SELECT t.snap_seq, t.board_slug, count(*) AS n_rows, count(DISTINCT t.task_id) AS n_task_ids
            FROM snapshot_tasks t LEFT JOIN reg r ON r.board_slug = t.board_slug
            LEFT JOIN named n ON n.snap_seq = t.snap_seq AND n.board_slug = t.board_slug
            WHERE coalesce(r.channel_id, n.channel_id) IS NULL
            GROUP BY ALL),
by_lower_name AS (SELECT lower(Name) AS lower_name, min(discord_channel_id) AS case_match_channel
                  FROM mirror_projects GROUP BY 1)
SELECT d.snap_seq, d.board_slug, d.n_rows, d.n_task_ids, dc.board_slug IS NOT NULL AS declared,
       h.case_match_channel
FROM dropped d LEFT JOIN declared dc ON dc.snap_seq = d.snap_seq AND dc.board_slug = d.board_slug
LEFT JOIN by_lower_name h ON h.lower_name = lower(d.board_slug)
