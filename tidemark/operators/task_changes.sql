SELECT snap_seq, shard_id, task_id, board_slug, name AS Name,
       CASE WHEN gcd IS TRUE THEN 'archived' ELSE status END AS status,
       coalesce(assignee, '') AS assignee,
       CASE WHEN length(coalesce(body, '')) > 2000 THEN substr(coalesce(body, ''), 1, 1997) || '...' ELSE coalesce(body, '') END AS body,
       coalesce(array_to_string(parents, ','), '') AS parents,
       coalesce(array_to_string(children, ','), '') AS children,
       try_cast(substr(created_at, 1, 10) AS DATE) AS created_at,
       try_cast(substr(updated_at, 1, 10) AS DATE) AS updated_at,
       CASE WHEN length(coalesce(CASE WHEN gcd IS TRUE AND (latest_summary IS NULL OR latest_summary = '') THEN 'tombstoned: kanban gc' ELSE latest_summary END, '')) > 2000 THEN substr(coalesce(CASE WHEN gcd IS TRUE AND (latest_summary IS NULL OR latest_summary = '') THEN 'tombstoned: kanban gc' ELSE latest_summary END, ''), 1, 1997) || '...' ELSE coalesce(CASE WHEN gcd IS TRUE AND (latest_summary IS NULL OR latest_summary = '') THEN 'tombstoned: kanban gc' ELSE latest_summary END, '') END AS latest_summary
FROM snapshot_tasks
