SELECT dt, count(*) AS order_count, coalesce(sum(final_total_amount), 0) AS amount, sum(joined)::BIGINT AS joined_lines,
    coalesce(sum(final_total_amount) FILTER (joined > 0), 0) AS joined_amount,
    coalesce(sum(final_total_amount * joined), 0) AS dashboard_amount
FROM (SELECT *, (SELECT count(*) FROM sales s WHERE s.order_id = o.id AND is_live) AS joined FROM first_orders o)
GROUP BY dt
