WITH src AS (
    SELECT task_id, CASE WHEN gcd IS TRUE THEN 'archived' ELSE status END AS status, board_slug,
           try_cast(substr(updated_at, 1, 10) AS DATE) AS day
    FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY board_slug DESC, shard_id DESC) AS rn
          FROM snapshot_tasks WHERE snap_seq = 1) WHERE rn = 1),
m AS (SELECT task_id, status, board_slug, updated_at AS day FROM mirror_tasks WHERE in_trash = false)
SELECT coalesce(s.task_id, m.task_id) AS task_id,
       CASE WHEN m.task_id IS NULL THEN 'missing' WHEN s.task_id IS NULL THEN 'extra'
            WHEN s.status IS NOT DISTINCT FROM m.status AND s.board_slug IS NOT DISTINCT FROM m.board_slug
                 AND s.day IS NOT DISTINCT FROM m.day THEN 'same' ELSE 'differs' END AS state
FROM src s FULL OUTER JOIN m ON m.task_id = s.task_id
