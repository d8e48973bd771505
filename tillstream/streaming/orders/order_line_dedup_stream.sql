SELECT id, seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, order_id, sku_id, order_price, sku_num, sku_name,
    create_time
FROM first_lines
