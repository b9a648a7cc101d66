WITH bt AS (SELECT ord, id AS task_id, board_slug, title AS name,
           CASE WHEN status IN ('ready', 'triage') THEN 'todo' ELSE status END AS status,
           assignee, coalesce(body, '') AS body, CASE WHEN created_at IS NOT NULL AND created_at <> 0 THEN strftime(make_timestamp((created_at)::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' ELSE '2026-12-01T00:00:00+00:00' END AS created_at, coalesce(strftime(make_timestamp((coalesce(nullif(completed_at, 0), nullif(started_at, 0), nullif(created_at, 0)))::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00', CASE WHEN created_at IS NOT NULL AND created_at <> 0 THEN strftime(make_timestamp((created_at)::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' ELSE '2026-12-01T00:00:00+00:00' END) AS updated_at
    FROM board_tasks),
done AS (SELECT task_id FROM push_state WHERE tombstoned = true),
tombs AS (SELECT * FROM bt WHERE status IN ('archived', 'cancelled') AND task_id NOT IN (SELECT task_id FROM done)),
ups AS (SELECT bt.* FROM bt LEFT JOIN push_state ps ON ps.task_id = bt.task_id
        WHERE bt.status NOT IN ('archived', 'cancelled') AND (ps.updated_at IS NULL OR ps.updated_at <> bt.updated_at))
SELECT ord, task_id, board_slug, row_number() OVER (ORDER BY board_slug, ord) <= 100 AS due FROM tombs
