WITH declared AS (SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> ''),
seen AS (SELECT DISTINCT snap_seq, board_slug FROM snapshot_tasks WHERE board_slug IS NOT NULL AND board_slug <> '')
SELECT snap_seq, board_slug, bool_or(d) AS declared FROM (
    SELECT snap_seq, board_slug, true AS d FROM declared
    UNION ALL SELECT snap_seq, board_slug, false FROM seen)
GROUP BY snap_seq, board_slug
