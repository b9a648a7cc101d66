WITH declared AS (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> '')
SELECT task_id, 'archived' AS status, DATE '2026-12-01' AS updated_at,
       'tombstoned: absent from kanban snapshot' AS latest_summary
FROM mirror_tasks
WHERE in_trash = false AND status IS DISTINCT FROM 'archived'
  AND board_slug IN (SELECT board_slug FROM declared WHERE snap_seq = 1)
  AND task_id NOT IN (SELECT task_id FROM snapshot_tasks WHERE snap_seq = 1)
