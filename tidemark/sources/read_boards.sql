WITH t AS (SELECT board_slug, count(*) AS n FROM board_tasks GROUP BY board_slug),
l AS (SELECT board_slug, count(*) AS n FROM task_links GROUP BY board_slug),
r AS (SELECT board_slug, count(*) AS n FROM task_runs GROUP BY board_slug)
SELECT t.board_slug, t.n AS n_tasks, coalesce(l.n, 0) AS n_links, coalesce(r.n, 0) AS n_runs
FROM t LEFT JOIN l ON l.board_slug = t.board_slug LEFT JOIN r ON r.board_slug = t.board_slug
