WITH descriptions AS (FROM sku_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT l.id AS order_detail_id, sku_id, spu_id, tm_id, category3_id,
    make_timestamp(epoch_us(d.arrived_at)) AS repaired_at
FROM first_lines l LEFT JOIN descriptions d ON d.id = l.sku_id
WHERE sku_id IS NOT NULL AND NOT EXISTS (FROM sku_info s WHERE s.id = l.sku_id AND s.arrived_at <= l.arrived_at)
