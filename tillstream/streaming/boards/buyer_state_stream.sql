SELECT user_id, '1' AS if_consumed, arg_min(id, seq) AS first_order_id, arg_min(arrived, seq) AS consumed_at,
    arg_max(id, seq) AS last_order_id, count(*) AS order_count, coalesce(sum(final_total_amount), 0) AS amount
FROM first_orders WHERE user_id IS NOT NULL GROUP BY user_id
