SELECT seq, endpoint, delivery_id, map_extract_value(headers, 'x-kanban-signature-256') AS signature, raw_body
FROM deliveries ORDER BY seq
