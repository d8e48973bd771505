WITH updates AS (
    FROM changes
    WHERE feed = 'object' AND tbl = 'order_info' AND kind IN ('insert', 'update')
        AND row_id IS NOT NULL AND ts IS NOT NULL
),
booked AS (
    SELECT row_id, image ->> '$.create_time' AS created, image ->> '$.final_total_amount' AS payment
    FROM updates WHERE kind = 'insert' QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq) = 1
),
latest AS (
    SELECT row_id, image ->> '$.order_status' AS order_status
    FROM updates QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(created, '%Y-%m-%d %H:%M:%S')::DATE END AS dt,
    order_status, count(*) AS order_count,
    coalesce(sum(try_cast(payment AS DECIMAL(18, 2))) FILTER (regexp_full_match(payment, '-?\d+(\.\d\d?0*)?')), 0)
        AS amount
FROM booked JOIN latest USING (row_id) GROUP BY ALL
