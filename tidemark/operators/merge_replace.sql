SELECT c.channel_id AS discord_channel_id, c.name AS Name, c.topic AS discord_topic, m.status, m.notes
FROM channels c LEFT JOIN mirror_projects m ON m.discord_channel_id = c.channel_id
WHERE c.parent_id = '100000000000000001'
