SELECT table_name, op, row_id, min(feed) AS only_in, min(seq) AS first_seq
FROM changes WHERE row_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT feed) = 1
