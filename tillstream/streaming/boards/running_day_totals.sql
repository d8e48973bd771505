SELECT DISTINCT minute_start, count(*) OVER since_midnight AS order_count,
    count(DISTINCT user_id) OVER since_midnight AS buyers,
    coalesce(sum(final_total_amount) OVER since_midnight, 0) AS amount
FROM (SELECT *, date_trunc('minute', created_at) AS minute_start FROM first_orders WHERE dt IS NOT NULL)
WINDOW since_midnight AS (PARTITION BY dt ORDER BY minute_start)
