SELECT seq, 'ODS_' || upper(tbl) AS topic, row_key AS row_id, image::VARCHAR AS message FROM routed_images
