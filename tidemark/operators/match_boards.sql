WITH text AS (SELECT lower(name) AS lname, arg_max(channel_id, ord) AS channel_id
              FROM channels WHERE type = 0 GROUP BY lower(name)),
b AS (SELECT DISTINCT board_slug FROM board_tasks)
SELECT b.board_slug, t.channel_id, t.channel_id IS NOT NULL AS matched, false AS required
FROM b LEFT JOIN text t ON t.lname = lower(b.board_slug)
