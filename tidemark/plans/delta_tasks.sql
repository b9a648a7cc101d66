WITH gen AS (SELECT * FROM snapshot_tasks WHERE snap_seq = 1),
reg AS (SELECT board_slug, channel_id FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''),
active AS (SELECT board_slug FROM (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> '') WHERE snap_seq = 1
    UNION SELECT board_slug FROM snapshot_tasks WHERE snap_seq = 1 AND board_slug IS NOT NULL AND board_slug <> ''),
named AS (SELECT a.board_slug, min(p.discord_channel_id) AS channel_id
          FROM active a JOIN mirror_projects p ON p.Name = a.board_slug
          WHERE a.board_slug NOT IN (SELECT board_slug FROM reg) GROUP BY a.board_slug),
bmap AS (SELECT board_slug, channel_id FROM reg UNION ALL SELECT board_slug, channel_id FROM named),
declared AS (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> ''),
mapped AS (SELECT g.*, b.channel_id AS parent_project,
                  row_number() OVER (PARTITION BY g.task_id ORDER BY g.board_slug DESC, g.shard_id DESC) AS rn
           FROM gen g JOIN bmap b ON b.board_slug = g.board_slug
           WHERE g.updated_at > '2026-06-01T00:00:00+00:00'),
one AS (SELECT * FROM mapped WHERE rn = 1),
up AS (SELECT task_id, name AS Name, board_slug,
           CASE WHEN gcd IS TRUE THEN 'archived' ELSE status END AS status,
           coalesce(assignee, '') AS assignee, CASE WHEN length(coalesce(body, '')) > 2000 THEN substr(coalesce(body, ''), 1, 1997) || '...' ELSE coalesce(body, '') END AS body,
           coalesce(array_to_string(parents, ','), '') AS parents,
           coalesce(array_to_string(children, ','), '') AS children,
           try_cast(substr(created_at, 1, 10) AS DATE) AS created_at,
           try_cast(substr(updated_at, 1, 10) AS DATE) AS updated_at,
           CASE WHEN length(coalesce(CASE WHEN gcd IS TRUE AND (latest_summary IS NULL OR latest_summary = '') THEN 'tombstoned: kanban gc' ELSE latest_summary END, '')) > 2000 THEN substr(coalesce(CASE WHEN gcd IS TRUE AND (latest_summary IS NULL OR latest_summary = '') THEN 'tombstoned: kanban gc' ELSE latest_summary END, ''), 1, 1997) || '...' ELSE coalesce(CASE WHEN gcd IS TRUE AND (latest_summary IS NULL OR latest_summary = '') THEN 'tombstoned: kanban gc' ELSE latest_summary END, '') END AS latest_summary,
           parent_project
    FROM one),
absent AS (SELECT task_id FROM mirror_tasks
           WHERE in_trash = false AND status IS DISTINCT FROM 'archived'
             AND board_slug IN (SELECT board_slug FROM declared WHERE snap_seq = 1)
             AND task_id NOT IN (SELECT task_id FROM gen)),
nonempty AS (SELECT count(*) > 0 AS ok FROM gen),
merged AS (
    SELECT m.task_id,
           CASE WHEN u.task_id IS NOT NULL THEN u.Name ELSE m.Name END AS Name,
           CASE WHEN u.task_id IS NOT NULL THEN u.board_slug ELSE m.board_slug END AS board_slug,
           CASE WHEN u.task_id IS NOT NULL THEN u.status WHEN a.task_id IS NOT NULL THEN 'archived' ELSE m.status END AS status,
           CASE WHEN u.task_id IS NOT NULL THEN u.assignee ELSE m.assignee END AS assignee,
           CASE WHEN u.task_id IS NOT NULL THEN u.body ELSE m.body END AS body,
           CASE WHEN u.task_id IS NOT NULL THEN u.parents ELSE m.parents END AS parents,
           CASE WHEN u.task_id IS NOT NULL THEN u.children ELSE m.children END AS children,
           CASE WHEN u.task_id IS NOT NULL THEN u.created_at ELSE m.created_at END AS created_at,
           CASE WHEN u.task_id IS NOT NULL THEN u.updated_at WHEN a.task_id IS NOT NULL THEN DATE '2026-12-01'
                ELSE m.updated_at END AS updated_at,
           CASE WHEN u.task_id IS NOT NULL THEN u.latest_summary
                WHEN a.task_id IS NOT NULL THEN 'tombstoned: absent from kanban snapshot' ELSE m.latest_summary END AS latest_summary,
           CASE WHEN u.task_id IS NOT NULL THEN u.parent_project ELSE m.parent_project END AS parent_project,
           m.in_trash
    FROM mirror_tasks m LEFT JOIN up u ON u.task_id = m.task_id LEFT JOIN absent a ON a.task_id = m.task_id
    UNION ALL
    SELECT u.*, false AS in_trash FROM up u WHERE u.task_id NOT IN (SELECT task_id FROM mirror_tasks))
SELECT * FROM merged WHERE (SELECT ok FROM nonempty)
UNION ALL
SELECT task_id, Name, board_slug, status, assignee, body, parents, children, created_at, updated_at,
       latest_summary, parent_project, in_trash
FROM mirror_tasks WHERE NOT (SELECT ok FROM nonempty)
