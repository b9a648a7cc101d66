WITH ch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY board_slug DESC, shard_id DESC) AS rn
                   FROM snapshot_tasks WHERE snap_seq = 2 AND task_id <> '') WHERE rn = 1)
SELECT c.task_id, CASE WHEN m.task_id IS NULL THEN 'created' ELSE 'updated' END AS action,
       c.name AS Name, c.status, c.board_slug, m.assignee, coalesce(m.in_trash, false) AS in_trash
FROM ch c LEFT JOIN mirror_tasks m ON m.task_id = c.task_id
