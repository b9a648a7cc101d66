SELECT p.discord_channel_id,
       CASE WHEN c.channel_id IS NULL THEN 'no_channel'
            WHEN p.Name IS NOT DISTINCT FROM (CASE WHEN c.name = '' THEN '(unnamed)' ELSE c.name END)
             AND p.discord_topic IS NOT DISTINCT FROM coalesce(c.topic, '')
             AND p.discord_category_id IS NOT DISTINCT FROM c.parent_id
             AND p.discord_archived IS NOT DISTINCT FROM coalesce(c.parent_id = '100000000000000002', false) THEN 'none'
            ELSE 'drift' END AS drift
FROM mirror_projects p LEFT JOIN channels c ON c.channel_id = p.discord_channel_id
