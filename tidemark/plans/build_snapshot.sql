WITH bt AS (SELECT ord, id AS task_id, board_slug, title AS name,
           CASE WHEN status IN ('ready', 'triage') THEN 'todo' ELSE status END AS status,
           assignee, coalesce(body, '') AS body, CASE WHEN created_at IS NOT NULL AND created_at <> 0 THEN strftime(make_timestamp((created_at)::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' ELSE '2026-12-01T00:00:00+00:00' END AS created_at, coalesce(strftime(make_timestamp((coalesce(nullif(completed_at, 0), nullif(started_at, 0), nullif(created_at, 0)))::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00', CASE WHEN created_at IS NOT NULL AND created_at <> 0 THEN strftime(make_timestamp((created_at)::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' ELSE '2026-12-01T00:00:00+00:00' END) AS updated_at
    FROM board_tasks),
par AS (SELECT board_slug, child_id AS id, list_sort(list(parent_id)) AS parents FROM task_links GROUP BY ALL),
chi AS (SELECT board_slug, parent_id AS id, list_sort(list(child_id)) AS children FROM task_links GROUP BY ALL),
ls AS (SELECT board_slug, task_id, summary FROM (
          SELECT *, row_number() OVER (PARTITION BY board_slug, task_id ORDER BY ended_at DESC NULLS LAST, summary DESC) AS rn
          FROM task_runs WHERE outcome = 'completed' AND summary IS NOT NULL) WHERE rn = 1)
SELECT t.task_id, t.board_slug, t.name, t.status, t.assignee, t.body,
       coalesce(p.parents, []::VARCHAR[]) AS parents, coalesce(c.children, []::VARCHAR[]) AS children,
       t.created_at, t.updated_at, ls.summary AS latest_summary, t.ord
FROM bt t LEFT JOIN par p ON p.board_slug = t.board_slug AND p.id = t.task_id
LEFT JOIN chi c ON c.board_slug = t.board_slug AND c.id = t.task_id
LEFT JOIN ls ON ls.board_slug = t.board_slug AND ls.task_id = t.task_id
