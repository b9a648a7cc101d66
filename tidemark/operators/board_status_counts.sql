SELECT board_slug, CASE WHEN status IN ('ready', 'triage') THEN 'todo' ELSE status END AS status, count(*) AS n
FROM board_tasks GROUP BY ALL
