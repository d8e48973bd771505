SELECT tm_id, sum(gross) AS gross, sum(gross / original_total_amount * coalesce(benefit_reduce_amount, 0)) AS discount,
    sum(gross / original_total_amount * coalesce(feight_fee, 0)) AS freight
FROM sales LEFT JOIN skus ON skus.id = sku_id WHERE original_total_amount <> 0 GROUP BY tm_id
