SELECT window_start, window_start + INTERVAL 100 SECONDS AS window_end, count(*) AS order_count,
    coalesce(sum(final_total_amount), 0) AS amount, max(final_total_amount) AS largest
FROM (
    SELECT final_total_amount,
        epoch_ms((floor(epoch_ms(arrived) / 5000)::BIGINT - unnest(range(20))) * 5000) AS window_start
    FROM first_orders
)
GROUP BY window_start
