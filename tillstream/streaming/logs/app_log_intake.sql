SELECT seq, CASE WHEN doc IS NULL THEN 'REJECTED' WHEN is_start THEN 'START' ELSE 'EVENT' END AS route, log_date,
    json(doc)::VARCHAR AS message
FROM logs
