WITH e AS (SELECT board_slug, parent_id, child_id, count(*) AS n FROM task_links GROUP BY ALL),
ids AS (SELECT DISTINCT board_slug, id FROM board_tasks),
f AS (SELECT e.*,
             EXISTS (SELECT 1 FROM ids WHERE ids.board_slug = e.board_slug AND ids.id = e.parent_id) AS hp,
             EXISTS (SELECT 1 FROM ids WHERE ids.board_slug = e.board_slug AND ids.id = e.child_id) AS hc
      FROM e)
SELECT board_slug, parent_id, child_id,
       CASE WHEN parent_id = child_id THEN 'self' WHEN NOT hp AND NOT hc THEN 'missing_both'
            WHEN NOT hp THEN 'missing_parent' ELSE 'missing_child' END AS problem, n
FROM f WHERE parent_id = child_id OR NOT hp OR NOT hc
