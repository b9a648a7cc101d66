SELECT seq, delivery_id, CASE WHEN sig IS NULL OR NOT starts_with(sig, 'sha256=') THEN 'malformed' WHEN sig <> 'sha256=' || sha256(unhex('383931337134333337712f393f2e392871693f6d3a5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c') || unhex(sha256(unhex('52535b591b5e59595d1b4553554453421b0355075036363636363636363636363636363636363636363636363636363636363636363636363636363636363636') || raw_body))) THEN 'mismatch' END AS auth_error
FROM (SELECT *, map_extract_value(headers, 'x-kanban-signature-256') AS sig FROM deliveries)
