SELECT task_id, board_slug, parent_project, in_trash
FROM mirror_tasks
WHERE parent_project IS NOT NULL
  AND parent_project NOT IN (SELECT discord_channel_id FROM mirror_projects)
