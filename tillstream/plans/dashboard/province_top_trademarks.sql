WITH sold AS (
    SELECT province_id, tm_id, coalesce(sum(sku_num), 0)::BIGINT AS units
    FROM sales JOIN skus ON skus.id = sku_id
    WHERE province_id IS NOT NULL AND tm_id IS NOT NULL GROUP BY ALL
)
SELECT province_id, (row_number() OVER (PARTITION BY province_id ORDER BY units DESC, tm_id))::INT AS place, tm_id,
    tm_name, units
FROM sold LEFT JOIN trademarks USING (tm_id) QUALIFY place <= 3
