SELECT h.order_id, count(*) AS line_count, sum(gross) AS origin_amount_sum,
    sum(final_detail_amount) AS split_amount_sum,
    coalesce(o.final_total_amount, 0) - sum(final_detail_amount) AS unallocated
FROM shares h JOIN first_orders o ON o.id = h.order_id
WHERE split = 'balanced' GROUP BY h.order_id, o.final_total_amount
