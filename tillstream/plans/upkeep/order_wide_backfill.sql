WITH earliest AS (
    SELECT id FROM first_orders WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS LAST, id) = 1
)
SELECT s.id AS order_detail_id, s.order_id, order_status, s.create_time, user_id, sku_id, order_price AS sku_price,
    sku_num, s.sku_name, benefit_reduce_amount, original_total_amount, feight_fee, final_total_amount,
    final_detail_amount, CASE WHEN s.order_id IN (FROM earliest) THEN '1' ELSE '0' END AS if_first_order,
    p.name AS province_name, p.area_code AS province_area_code, u.age_group AS user_age_group,
    u.gender_name AS user_gender, dt, k.spu_id, k.tm_id, k.category3_id, f.spu_name, t.tm_name, c.name AS category3_name
FROM sales s
JOIN shares h ON h.id = s.id AND h.split = 'balanced'
LEFT JOIN provinces p ON p.id = province_id
LEFT JOIN users u ON u.id = user_id
LEFT JOIN skus k ON k.id = sku_id
LEFT JOIN spus f ON f.id = k.spu_id
LEFT JOIN trademarks t ON t.tm_id = k.tm_id
LEFT JOIN categories c ON c.id = k.category3_id
