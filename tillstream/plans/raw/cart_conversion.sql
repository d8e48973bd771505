WITH inserted AS MATERIALIZED (
    SELECT table_name, row_id, ts,
        try_cast(regexp_extract(image ->> 'user_id', '^-?\d+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(image ->> 'sku_id', '^-?\d+$') AS BIGINT) AS sku_id,
        try_cast(regexp_extract(image ->> 'order_id', '^-?\d+$') AS BIGINT) AS order_id
    FROM changes WHERE feed = 'object' AND lower(kind) = 'insert' AND row_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq) = 1
)
SELECT sku_id, count(*) AS entries, count(*) FILTER (converts) AS converted, converted / entries AS rate
FROM (
    SELECT e.sku_id, EXISTS (
        FROM inserted o JOIN inserted l ON l.order_id = o.row_id
        WHERE o.table_name = 'order_info' AND l.table_name = 'order_detail'
            AND o.user_id = e.user_id AND l.sku_id = e.sku_id AND o.ts >= e.ts
    ) AS converts
    FROM inserted e WHERE e.table_name = 'cart_entry' AND e.user_id IS NOT NULL AND e.sku_id IS NOT NULL
)
GROUP BY sku_id
