WITH l AS (SELECT parent_project, list_sort(list(DISTINCT task_id)) AS kanban_tasks FROM mirror_tasks
           WHERE in_trash = false AND parent_project IS NOT NULL GROUP BY parent_project)
SELECT p.discord_channel_id, p.kanban_task_ids, coalesce(l.kanban_tasks, []::VARCHAR[]) AS kanban_tasks
FROM mirror_projects p LEFT JOIN l ON l.parent_project = p.discord_channel_id
