SELECT seq, pos, 'ODS_' || upper(tbl) AS topic, row_key AS row_id, image::VARCHAR AS message
FROM images WHERE feed = 'array'
