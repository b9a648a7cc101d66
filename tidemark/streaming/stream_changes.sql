WITH bt AS (
    SELECT ord, id AS task_id, board_slug,
           CASE WHEN status IN ('ready', 'triage') THEN 'todo' ELSE status END AS status,
           coalesce(strftime(make_timestamp(coalesce(nullif(completed_at, 0), nullif(started_at, 0), nullif(created_at, 0))::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00',
                    CASE WHEN created_at IS NOT NULL AND created_at <> 0
                         THEN strftime(make_timestamp(created_at::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00'
                         ELSE '2026-12-01T00:00:00+00:00' END) AS updated_at
    FROM board_tasks),
s AS (
    SELECT bt.*, ps.updated_at AS init_pushed, coalesce(ps.tombstoned, false) AS init_tomb,
           bt.status IN ('archived', 'cancelled') AS closed,
           lag(bt.status) OVER w AS prev_status, lag(bt.updated_at) OVER w AS prev_updated,
           coalesce(bool_or(bt.status IN ('archived', 'cancelled'))
                    OVER (PARTITION BY bt.task_id ORDER BY bt.ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS closed_before,
           row_number() OVER w AS rn
    FROM bt LEFT JOIN push_state ps ON ps.task_id = bt.task_id
    WINDOW w AS (PARTITION BY bt.task_id ORDER BY bt.ord)),
p AS (
    SELECT *, CASE WHEN rn = 1 THEN init_pushed WHEN prev_status IN ('archived', 'cancelled') THEN NULL
                   ELSE prev_updated END AS pushed_before
    FROM s)
SELECT task_id, ord, CASE WHEN closed THEN 'tombstone' ELSE 'upsert' END AS op,
       CASE WHEN NOT closed THEN updated_at END AS updated_at
FROM p
WHERE (closed AND NOT init_tomb AND NOT closed_before)
   OR (NOT closed AND updated_at IS DISTINCT FROM pushed_before)
