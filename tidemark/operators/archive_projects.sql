WITH c AS (
    SELECT t.seq, ch.channel_id IS NOT NULL AS has_ch, ch.parent_id,
           row_number() OVER (PARTITION BY t.discord_channel_id ORDER BY t.seq) AS rn
    FROM tool_calls t LEFT JOIN channels ch ON ch.channel_id = t.discord_channel_id
    WHERE t.tool = 'archive_project'),
s AS (
    SELECT *, CASE WHEN rn = 1 THEN parent_id WHEN parent_id IS NOT DISTINCT FROM '100000000000000001' THEN '100000000000000002' ELSE parent_id END AS cur
    FROM c)
SELECT seq, has_ch AND cur IS NOT DISTINCT FROM '100000000000000001' AS ok,
       CASE WHEN NOT has_ch THEN 'channel_not_found'
            WHEN cur IS DISTINCT FROM '100000000000000001' THEN 'channel_not_in_expected_category' END AS error,
       CASE WHEN NOT has_ch THEN NULL WHEN cur IS NOT DISTINCT FROM '100000000000000001' THEN '100000000000000001' ELSE coalesce(cur, 'none') END AS from_category,
       CASE WHEN has_ch AND cur IS NOT DISTINCT FROM '100000000000000001' THEN '100000000000000002' END AS to_category
FROM s
