WITH c AS (
    SELECT seq, task_id,
           CASE WHEN task_id IS NULL OR task_id = '' THEN 'invalid_task_id'
                WHEN status IS NULL OR status NOT IN ('todo', 'running', 'blocked', 'done', 'cancelled', 'archived')
                THEN 'invalid_status' END AS error
    FROM tool_calls WHERE tool = 'upsert_task'),
f AS (SELECT task_id, min(seq) AS first FROM c WHERE error IS NULL GROUP BY task_id)
SELECT c.seq, c.error IS NULL AS ok,
       CASE WHEN c.error IS NULL THEN
            CASE WHEN c.seq = f.first AND NOT coalesce(m.in_trash = false, false) THEN 'created' ELSE 'updated' END END AS action,
       c.task_id, c.error
FROM c LEFT JOIN f ON f.task_id = c.task_id LEFT JOIN mirror_tasks m ON m.task_id = c.task_id
