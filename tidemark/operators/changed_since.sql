SELECT snap_seq, shard_id, task_id, updated_at FROM snapshot_tasks
WHERE updated_at > '2026-11-13T00:00:00+00:00'
