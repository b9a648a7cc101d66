WITH declared AS (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> ''),
h AS (SELECT DISTINCT snap_seq, shard_id, generated_at FROM snapshots WHERE snap_seq = 1)
SELECT t.shard_id, t.task_id, t.board_slug, t.name, t.status, t.updated_at, t.gcd, h.generated_at,
       EXISTS (SELECT 1 FROM declared x WHERE x.snap_seq = 1 AND x.board_slug = t.board_slug) AS declared
FROM snapshot_tasks t JOIN h ON h.snap_seq = t.snap_seq AND h.shard_id = t.shard_id
