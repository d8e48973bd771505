SELECT link, missing_id, count(*) AS referrers
FROM (
    SELECT 'order_user' AS link, user_id AS missing_id FROM first_orders ANTI JOIN user_info t ON t.id = user_id
    UNION ALL SELECT 'order_province', province_id FROM first_orders ANTI JOIN base_province t ON t.id = province_id
    UNION ALL SELECT 'line_sku', sku_id FROM first_lines ANTI JOIN sku_info t ON t.id = sku_id
    UNION ALL SELECT 'sku_spu', spu_id FROM skus ANTI JOIN spu_info t ON t.id = spu_id
    UNION ALL SELECT 'sku_trademark', tm_id FROM skus ANTI JOIN base_trademark USING (tm_id)
    UNION ALL SELECT 'sku_category', category3_id FROM skus ANTI JOIN base_category3 t ON t.id = category3_id
)
GROUP BY link, missing_id
