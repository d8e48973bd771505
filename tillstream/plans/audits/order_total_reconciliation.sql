SELECT o.id AS order_id, coalesce(l.line_count, 0) AS line_count, coalesce(l.gross, 0) AS gross,
    coalesce(original_total_amount, 0) - coalesce(l.gross, 0) AS line_gap,
    coalesce(final_total_amount, 0)::DECIMAL(38, 2)
        - (coalesce(original_total_amount, 0) - coalesce(benefit_reduce_amount, 0) + coalesce(feight_fee, 0))
            AS payment_gap
FROM first_orders o
LEFT JOIN (SELECT order_id, count(*) AS line_count, sum(gross) AS gross FROM first_lines GROUP BY order_id) l
    ON l.order_id = o.id
WHERE line_gap <> 0 OR payment_gap <> 0
