SELECT channel_id, name, type, parent_id, topic,
       coalesce(regexp_full_match(channel_id, '[0-9]{1,20}'), false) AND type IS NOT NULL AS valid
FROM channels
