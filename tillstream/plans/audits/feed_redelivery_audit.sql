WITH deliveries AS (
    SELECT 'order_info' AS feed, * FROM order_info
    UNION ALL BY NAME SELECT 'order_detail' AS feed, * FROM order_detail
    UNION ALL BY NAME SELECT 'user_info' AS feed, * FROM user_info
    UNION ALL BY NAME SELECT 'sku_info' AS feed, * FROM sku_info
),
judged AS (
    SELECT feed, make_timestamp(epoch_us(arrived_at))::DATE AS dt,
        seq = min(seq) OVER (PARTITION BY feed, id) AS is_first,
        seq > min(seq) OVER (PARTITION BY content) AS is_repeat
    FROM (SELECT *, json_array(*COLUMNS(* EXCLUDE (seq, arrived_at))) AS content FROM deliveries)
)
SELECT feed, dt, count(*) AS messages, count(*) FILTER (is_first) AS firsts, count(*) FILTER (is_repeat) AS repeats,
    count(*) FILTER (NOT is_first AND NOT is_repeat) AS changes
FROM judged GROUP BY feed, dt
