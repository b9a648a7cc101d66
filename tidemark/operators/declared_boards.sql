SELECT DISTINCT snap_seq, b AS board_slug FROM (
    SELECT snap_seq, unnest(CASE WHEN boards IS NOT NULL THEN boards
                                 WHEN board IS NOT NULL AND board <> '' THEN [board]
                                 ELSE []::VARCHAR[] END) AS b
    FROM snapshots) WHERE b IS NOT NULL AND b <> ''
