WITH live AS (SELECT board_slug, count(*) AS n FROM mirror_tasks WHERE in_trash = false GROUP BY board_slug)
SELECT t.seq, p.discord_channel_id IS NOT NULL AS ok,
       CASE WHEN p.discord_channel_id IS NOT NULL THEN t.discord_channel_id END AS project_page_id,
       CASE WHEN p.discord_channel_id IS NOT NULL THEN coalesce(l.n, 0) ELSE 0 END::BIGINT AS tasks_relinked,
       CASE WHEN p.discord_channel_id IS NULL THEN 'project_not_found' END AS error
FROM tool_calls t LEFT JOIN mirror_projects p ON p.discord_channel_id = t.discord_channel_id
LEFT JOIN live l ON l.board_slug = t.board_slug
WHERE t.tool = 'bind_project_to_board'
