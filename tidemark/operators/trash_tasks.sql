WITH c AS (
    SELECT t.seq, t.task_id, row_number() OVER (PARTITION BY t.task_id ORDER BY t.seq) AS rn,
           coalesce(m.in_trash = false, false) AS live
    FROM tool_calls t LEFT JOIN mirror_tasks m ON m.task_id = t.task_id
    WHERE t.tool = 'tombstone_task')
SELECT seq, true AS ok,
       CASE WHEN rn = 1 AND live AND task_id <> '' THEN 'tombstoned' ELSE 'not_found' END AS action,
       task_id, NULL::VARCHAR AS error
FROM c
