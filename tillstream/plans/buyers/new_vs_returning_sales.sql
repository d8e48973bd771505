WITH kinds AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'anonymous'
        WHEN row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1 THEN 'first' ELSE 'repeat' END AS kind
    FROM first_orders WHERE dt IS NOT NULL
)
SELECT dt, kind, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
    coalesce(sum(final_total_amount), 0) AS amount,
    coalesce(sum(benefit_reduce_amount), 0) AS discount
FROM kinds GROUP BY dt, kind
