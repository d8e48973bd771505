WITH priced AS (
    SELECT sku_id, order_price, sku_num, s.price
    FROM first_lines l JOIN sku_info s ON s.id = l.sku_id AND s.arrived_at <= l.arrived_at
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY s.seq DESC) = 1
)
SELECT sku_id, count(*) AS line_count, count(*) FILTER (order_price < price) AS below_list,
    count(*) FILTER (order_price > price) AS above_list, sum((price - order_price) * sku_num) AS markdown
FROM priced WHERE price IS NOT NULL AND order_price IS NOT NULL AND sku_num IS NOT NULL GROUP BY sku_id
