WITH b AS (SELECT board_slug FROM board_tasks UNION SELECT board_slug FROM task_links
           UNION SELECT board_slug FROM task_runs),
n AS (SELECT board_slug, count(*) AS n FROM board_tasks GROUP BY board_slug)
SELECT b.board_slug, 2 AS version, coalesce(n.n, 0)::BIGINT AS n_tasks FROM b LEFT JOIN n ON n.board_slug = b.board_slug
