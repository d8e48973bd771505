SELECT o.id AS order_id, final_total_amount, s.ts AS start_ts, s.mid, s.ch
FROM first_orders o
LEFT JOIN starts s ON s.uid = o.user_id::VARCHAR
    AND s.ts BETWEEN epoch_ms(created_at) - 86400000 AND epoch_ms(created_at)
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC, s.seq DESC) = 1
