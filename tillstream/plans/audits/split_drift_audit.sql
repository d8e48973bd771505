SELECT h.order_id, sum(final_detail_amount) AS allocated, allocated - coalesce(o.final_total_amount, 0) AS drift,
    count(*) FILTER (took_remainder) AS remainder_lines
FROM shares h JOIN first_orders o ON o.id = h.order_id
WHERE split = 'live_on_all' GROUP BY h.order_id, o.final_total_amount HAVING drift <> 0
