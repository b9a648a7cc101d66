WITH c AS (
    SELECT t.seq, t.discord_channel_id AS id, ch.channel_id IS NOT NULL AS has_ch, p.discord_channel_id IS NOT NULL AS has_row,
           ch.name, ch.topic, ch.parent_id, p.Name AS pname, p.discord_topic AS ptopic,
           p.discord_category_id AS pcat, p.discord_archived AS parch
    FROM tool_calls t LEFT JOIN channels ch ON ch.channel_id = t.discord_channel_id
    LEFT JOIN mirror_projects p ON p.discord_channel_id = t.discord_channel_id
    WHERE t.tool = 'rebind_by_channel_id'),
s AS (SELECT *, min(CASE WHEN has_ch AND has_row THEN seq END) OVER (PARTITION BY id) AS first_ok FROM c)
SELECT seq, has_ch AND has_row AS ok, CASE WHEN has_ch AND has_row THEN 'rebound' END AS action,
       CASE WHEN NOT has_ch THEN 'channel_not_found' WHEN NOT has_row THEN 'no_notion_row_matches' END AS error,
       CASE WHEN has_ch AND has_row THEN
            CASE WHEN seq > first_ok THEN {'Name': nullif(CASE WHEN name = '' THEN '(unnamed)' ELSE name END, ''),
                 'discord_topic': nullif(coalesce(topic, ''), ''),
                 'discord_category_id': nullif(parent_id, ''),
                 'discord_archived': coalesce(parent_id = '100000000000000002', false)}
                 ELSE {'Name': nullif(pname, ''), 'discord_topic': nullif(ptopic, ''),
                        'discord_category_id': nullif(pcat, ''), 'discord_archived': parch} END END AS before,
       CASE WHEN has_ch AND has_row THEN
            {'Name': nullif(name, ''), 'discord_topic': nullif(coalesce(topic, ''), ''),
              'discord_category_id': nullif(parent_id, ''), 'discord_archived': coalesce(parent_id = '100000000000000002', false)} END AS after
FROM s
