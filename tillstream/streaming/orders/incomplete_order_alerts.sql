SELECT o.id AS order_id, o.arrived + INTERVAL 100 SECONDS AS deadline, count(l.id) AS line_count,
    coalesce(o.original_total_amount, 0) - coalesce(sum(l.gross), 0) AS missing_amount
FROM first_orders o
LEFT JOIN first_lines l ON l.order_id = o.id AND epoch_us(l.arrived_at) <= epoch_us(o.arrived_at) + 100000000
GROUP BY o.id, o.arrived, o.original_total_amount
HAVING line_count = 0 OR missing_amount <> 0
