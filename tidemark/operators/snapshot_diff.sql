WITH one AS (
    SELECT snap_seq, task_id, status, board_slug, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY snap_seq, task_id ORDER BY board_slug DESC, shard_id DESC) AS rn
          FROM snapshot_tasks) WHERE rn = 1),
g AS (SELECT DISTINCT snap_seq FROM snapshots),
pairs AS (SELECT snap_seq FROM g WHERE snap_seq - 1 IN (SELECT snap_seq FROM g)),
cur AS (SELECT o.* FROM one o WHERE o.snap_seq IN (SELECT snap_seq FROM pairs)),
prev AS (SELECT o.snap_seq + 1 AS snap_seq, o.task_id, o.status, o.board_slug, o.updated_at FROM one o
         WHERE o.snap_seq + 1 IN (SELECT snap_seq FROM pairs))
SELECT coalesce(c.snap_seq, p.snap_seq) AS snap_seq, coalesce(c.task_id, p.task_id) AS task_id,
       CASE WHEN p.task_id IS NULL THEN 'added' WHEN c.task_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prev p ON p.snap_seq = c.snap_seq AND p.task_id = c.task_id
WHERE p.task_id IS NULL OR c.task_id IS NULL OR c.status <> p.status OR c.board_slug <> p.board_slug
   OR c.updated_at <> p.updated_at
