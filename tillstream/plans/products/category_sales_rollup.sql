SELECT (3 - bit_count(grouping(category2_id, category3_id, spu_id)))::INT AS depth, category2_id, category3_id, spu_id,
    coalesce(sum(sku_num), 0)::BIGINT AS units, sum(gross) AS gross, count(DISTINCT order_id) AS order_count
FROM first_lines LEFT JOIN skus k ON k.id = sku_id LEFT JOIN categories c ON c.id = k.category3_id
GROUP BY ROLLUP (category2_id, category3_id, spu_id) HAVING count(*) > 0
