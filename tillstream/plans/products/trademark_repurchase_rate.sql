WITH purchases AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, tm_id, user_id, count(DISTINCT order_id) AS order_count
    FROM sales JOIN skus ON skus.id = sku_id
    WHERE dt IS NOT NULL AND user_id IS NOT NULL AND tm_id IS NOT NULL GROUP BY ALL
)
SELECT month_start, tm_id, count(*) AS buyers, count(*) FILTER (order_count > 1) AS repeat_buyers,
    repeat_buyers / buyers AS rate
FROM purchases GROUP BY month_start, tm_id
