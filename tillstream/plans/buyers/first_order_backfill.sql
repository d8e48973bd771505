SELECT id, user_id, dt AS create_date, strftime(created_at, '%H') AS create_hour,
    CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS LAST, id) END
        AS order_number,
    CASE WHEN order_number = 1 THEN '1' ELSE '0' END AS if_first_order
FROM first_orders
