WITH par AS (SELECT board_slug, child_id AS id, list_sort(list(parent_id)) AS parents FROM task_links GROUP BY ALL),
chi AS (SELECT board_slug, parent_id AS id, list_sort(list(child_id)) AS children FROM task_links GROUP BY ALL)
SELECT t.ord, t.id AS task_id, coalesce(p.parents, []::VARCHAR[]) AS parents, coalesce(c.children, []::VARCHAR[]) AS children
FROM board_tasks t LEFT JOIN par p ON p.board_slug = t.board_slug AND p.id = t.id
LEFT JOIN chi c ON c.board_slug = t.board_slug AND c.id = t.id
