SELECT DISTINCT parent_project AS discord_channel_id, task_id FROM mirror_tasks
WHERE in_trash = false AND parent_project IS NOT NULL
