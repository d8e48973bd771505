SELECT dt, user_id, sku_id, u.gender AS user_gender, u.user_level, k.sku_name, k.spu_id, k.tm_id, k.category3_id,
    c.name AS category3_name, c.category2_id, coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
    count(DISTINCT order_id) AS order_count, sum(gross) AS order_amount
FROM sales
LEFT JOIN users u ON u.id = user_id LEFT JOIN skus k ON k.id = sku_id LEFT JOIN categories c ON c.id = k.category3_id
WHERE dt IS NOT NULL AND user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ALL
