SELECT id AS task_id, list_sort(list(DISTINCT board_slug)) AS boards, count(*) AS n_rows
FROM board_tasks GROUP BY id HAVING count(DISTINCT board_slug) >= 2
