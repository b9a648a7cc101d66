SELECT snap_seq, task_id, board_slug, updated_at, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY snap_seq, task_id ORDER BY board_slug DESC, shard_id DESC) AS rn,
           count(*) OVER (PARTITION BY snap_seq, task_id) AS n_rows
    FROM snapshot_tasks)
WHERE rn = 1
