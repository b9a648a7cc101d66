WITH d AS (
    SELECT seq, endpoint, raw_body, map_extract_value(headers, 'x-kanban-signature-256') AS sig,
           CASE WHEN json_valid(decode(raw_body)) AND json_type(decode(raw_body)::JSON) = 'OBJECT'
                THEN decode(raw_body)::JSON END AS j
    FROM deliveries),
good AS (
    SELECT seq, j, j->>'event_type' AS et FROM d ),
accepted AS (
    SELECT * FROM good
    WHERE j IS NOT NULL AND et IN ('upsert', 'tombstone', 'bulk_upsert')
      AND NOT (et = 'upsert' AND json_type(j->'task_payload') IS DISTINCT FROM 'OBJECT')
      AND NOT (et = 'tombstone' AND coalesce(j->>'kanban_id', '') = '')
      AND NOT (et = 'bulk_upsert' AND (json_type(j->'tasks') IS DISTINCT FROM 'ARRAY'
                                       OR json_array_length(j->'tasks') = 0))),
items AS (
    SELECT seq, 0 AS pos, 'upsert' AS op, j->'task_payload' AS t, NULL AS kid, NULL AS kboard
    FROM accepted WHERE et = 'upsert'
    UNION ALL
    SELECT seq, 0, 'tombstone', NULL, j->>'kanban_id', j->>'board_slug' FROM accepted WHERE et = 'tombstone'
    UNION ALL
    SELECT seq, i, 'upsert', j->'tasks'->(i::INTEGER), NULL, NULL
    FROM (SELECT seq, j, unnest(range(json_array_length(j->'tasks')::BIGINT)) AS i FROM accepted WHERE et = 'bulk_upsert')),
ops AS (
    SELECT seq, pos::INTEGER AS pos, op,
           CASE WHEN op = 'tombstone' THEN kid ELSE t->>'task_id' END AS task_id,
           CASE WHEN op = 'tombstone' THEN kboard ELSE t->>'board_slug' END AS board_slug,
           CASE WHEN op = 'upsert' THEN t->>'updated_at' END AS updated_at
    FROM items),
outcome AS (
    SELECT d.seq, d.endpoint,
           (sig IS NOT NULL AND starts_with(sig, 'sha256=') AND sig = 'sha256=' || sha256(unhex('383931337134333337712f393f2e392871693f6d3a5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c') || unhex(sha256(unhex('52535b591b5e59595d1b4553554453421b0355075036363636363636363636363636363636363636363636363636363636363636363636363636363636363636') || raw_body))))
           AND d.seq IN (SELECT seq FROM accepted) AS ok
    FROM d),
grouped AS (
    SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY endpoint ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp
    FROM outcome),
streaks AS (
    SELECT seq, endpoint, ok,
           (CASE WHEN ok THEN 0
                 ELSE row_number() OVER (PARTITION BY endpoint, grp ORDER BY seq) - CASE WHEN grp > 0 THEN 1 ELSE 0 END
            END)::INTEGER AS streak
    FROM grouped)
SELECT endpoint, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS n_failed, max(streak)::BIGINT AS max_streak,
       max(streak) >= 5 AS disabled
FROM streaks GROUP BY endpoint
