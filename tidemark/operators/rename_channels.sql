WITH c AS (
    SELECT t.seq, t.discord_channel_id, t.new_name, ch.channel_id IS NOT NULL AS has_ch, ch.name AS cur,
           coalesce(regexp_full_match(t.new_name, '[a-z0-9-]{1,100}'), false) AS valid
    FROM tool_calls t LEFT JOIN channels ch ON ch.channel_id = t.discord_channel_id
    WHERE t.tool = 'rename_project_channel'),
s AS (
    SELECT *, last_value(CASE WHEN has_ch AND valid THEN new_name END IGNORE NULLS)
              OVER (PARTITION BY discord_channel_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM c)
SELECT seq, has_ch AND valid AS ok,
       CASE WHEN NOT has_ch THEN 'unknown' ELSE coalesce(prev, cur) END AS old_name,
       new_name, discord_channel_id AS channel_id,
       CASE WHEN NOT has_ch THEN 'channel_not_found' WHEN NOT valid THEN 'invalid_name' END AS error
FROM s
