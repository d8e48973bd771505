SELECT CASE WHEN o.id IS NULL THEN 'no_order' WHEN l.arrived_at > o.arrived_at THEN 'line_late' ELSE 'order_late' END
    AS reason,
    l.id, l.order_id, l.gross AS amount, (epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) / 1000000 AS gap_seconds
FROM first_lines l LEFT JOIN first_orders o ON o.id = l.order_id
WHERE o.id IS NULL OR abs(gap_seconds) > 100
UNION ALL
SELECT 'no_lines', id, id, coalesce(final_total_amount, 0), NULL
FROM first_orders o WHERE NOT EXISTS (FROM first_lines l WHERE l.order_id = o.id)
