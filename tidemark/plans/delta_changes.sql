WITH gen AS (SELECT * FROM snapshot_tasks WHERE snap_seq = 1),
reg AS (SELECT board_slug, channel_id FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''),
declared AS (SELECT DISTINCT b AS board_slug FROM (
    SELECT unnest(CASE WHEN boards IS NOT NULL THEN boards
                       WHEN board IS NOT NULL AND board <> '' THEN [board]
                       ELSE []::VARCHAR[] END) AS b
    FROM snapshots WHERE snap_seq = 1) WHERE b IS NOT NULL AND b <> ''),
active AS (SELECT board_slug FROM declared
           UNION SELECT board_slug FROM gen WHERE board_slug IS NOT NULL AND board_slug <> ''),
named AS (SELECT a.board_slug, min(p.discord_channel_id) AS channel_id
          FROM active a JOIN mirror_projects p ON p.Name = a.board_slug
          WHERE a.board_slug NOT IN (SELECT board_slug FROM reg) GROUP BY ALL),
mapped AS (SELECT g.*, coalesce(r.channel_id, n.channel_id) AS parent_project
           FROM gen g LEFT JOIN reg r ON r.board_slug = g.board_slug
           LEFT JOIN named n ON n.board_slug = g.board_slug
           WHERE g.updated_at > '2026-06-01T00:00:00+00:00'
             AND coalesce(r.channel_id, n.channel_id) IS NOT NULL),
one AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY task_id
        ORDER BY board_slug DESC, shard_id DESC, snap_seq DESC, name DESC, status DESC, assignee DESC,
                 body DESC, parents DESC, children DESC, created_at DESC, updated_at DESC,
                 latest_summary DESC, gcd DESC, parent_project DESC) AS rn
    FROM mapped) WHERE rn = 1)
SELECT task_id, 'upsert' AS kind, CASE WHEN gcd IS TRUE THEN 'archived' ELSE status END AS status,
       try_cast(substr(updated_at, 1, 10) AS DATE) AS updated_at, parent_project
FROM one
UNION ALL
SELECT task_id, 'tombstone' AS kind, 'archived' AS status, DATE '2026-12-01' AS updated_at, parent_project
FROM mirror_tasks
WHERE in_trash = false AND status IS DISTINCT FROM 'archived'
  AND board_slug IN (SELECT board_slug FROM declared)
  AND task_id NOT IN (SELECT task_id FROM gen)
