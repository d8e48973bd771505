WITH current_rows AS MATERIALIZED (
    SELECT table_name, row_id, image ->> 'order_status' AS order_status, image ->> 'create_time' AS created,
        try_cast(regexp_extract(image ->> 'tm_id', '^-?\d+$') AS BIGINT) AS tm_id,
        try_cast(regexp_extract(image ->> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
        try_cast(regexp_extract(image ->> 'sku_id', '^-?\d+$') AS BIGINT) AS sku_id,
        try_cast(regexp_extract(image ->> 'sku_num', '^-?\d+$') AS BIGINT) AS sku_num,
        try_cast(regexp_extract(image ->> 'order_price', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2)) AS order_price
    FROM changes WHERE feed = 'object' AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1 AND op <> 'delete'
),
paid_orders AS (
    SELECT row_id, try_strptime(created, '%Y-%m-%d %H:%M:%S')::DATE AS dt
    FROM current_rows
    WHERE table_name = 'order_info' AND order_status IN ('PAID', 'SHIPPED', 'DONE')
        AND regexp_full_match(created, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
)
SELECT o.dt, s.tm_id, count(*) AS line_count, count(DISTINCT l.order_id) AS order_count,
    sum(coalesce(l.sku_num * l.order_price::DECIMAL(38, 2), 0)) AS gross
FROM current_rows l
JOIN paid_orders o ON o.row_id = l.order_id AND o.dt IS NOT NULL
LEFT JOIN current_rows s ON s.table_name = 'sku_info' AND s.row_id = l.sku_id
WHERE l.table_name = 'order_detail'
GROUP BY ALL
