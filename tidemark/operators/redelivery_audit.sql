SELECT delivery_id, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT raw_body) = 1 AS same_body
FROM deliveries GROUP BY delivery_id HAVING count(*) >= 2
