SELECT id, spu_id, price, sku_name, tm_id, category3_id, create_time, category3_name, spu_name, tm_name
FROM sku_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
