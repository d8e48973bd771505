SELECT tm_id, tm_name FROM trademarks
