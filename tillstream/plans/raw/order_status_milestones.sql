WITH updates AS (
    SELECT row_id AS order_id, image ->> 'order_status' AS status, kind, epoch_ms(ts * 1000) AS moment, seq
    FROM changes
    WHERE feed = 'object' AND tbl = 'order_info' AND kind IN ('insert', 'update') AND ts IS NOT NULL
        AND row_id IS NOT NULL
)
SELECT order_id, last(status ORDER BY moment, seq) AS order_status, min(moment) FILTER (kind = 'insert') AS created_at,
    min(moment) FILTER (status = 'PAID') AS paid_at, min(moment) FILTER (status = 'SHIPPED') AS shipped_at,
    min(moment) FILTER (status = 'DONE') AS done_at, date_diff('second', created_at, paid_at) AS seconds_to_pay,
    date_diff('second', paid_at, shipped_at) AS seconds_to_ship
FROM updates GROUP BY order_id
