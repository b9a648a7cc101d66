WITH reg AS (SELECT board_slug, channel_id FROM board_registry WHERE channel_id IS NOT NULL AND channel_id <> ''),
counts AS (SELECT t.snap_seq, count(*) AS n_tasks,
                  count(*) FILTER (WHERE t.board_slug IN (SELECT board_slug FROM reg)) AS n_mapped
           FROM snapshot_tasks t GROUP BY t.snap_seq),
g AS (SELECT DISTINCT snap_seq FROM snapshots)
SELECT g.snap_seq, coalesce(n_tasks, 0) AS n_tasks, coalesce(n_mapped, 0) AS n_mapped,
       CASE WHEN coalesce(n_tasks, 0) = 0 THEN 'skip' ELSE 'run' END AS delta_verdict,
       CASE WHEN coalesce(n_tasks, 0) = 0 OR coalesce(n_mapped, 0) = 0 THEN 'skip' ELSE 'run' END AS backfill_verdict
FROM g LEFT JOIN counts USING (snap_seq)
