SELECT feed, seq, pos, table_name, op, row_id,
    epoch_ms(CASE WHEN feed = 'object' THEN ts * 1000 ELSE ts END) AS changed_at
FROM changes
