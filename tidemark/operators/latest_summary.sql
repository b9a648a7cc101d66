SELECT board_slug, task_id, summary AS latest_summary FROM (
    SELECT *, row_number() OVER (PARTITION BY board_slug, task_id ORDER BY ended_at DESC NULLS LAST, summary DESC) AS rn
    FROM task_runs WHERE outcome = 'completed' AND summary IS NOT NULL)
WHERE rn = 1
