SELECT table_name, row_id, seq AS last_seq, image::VARCHAR AS image
FROM changes WHERE feed = 'object' AND row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1 AND op <> 'delete'
