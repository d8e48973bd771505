-- The routed rows stand in for the typed feeds. Members on which the ranking doesn't depend are left null.
WITH parsed AS MATERIALIZED (
    SELECT tbl, seq, arrived_at,
        try_cast(regexp_extract(image ->> 'id', '^-?\d+$') AS BIGINT) AS id,
        try_cast(regexp_extract(image ->> 'tm_id', '^-?\d+$') AS BIGINT) AS tm_id,
        try_cast(regexp_extract(image ->> 'spu_id', '^-?\d+$') AS BIGINT) AS spu_id,
        try_cast(regexp_extract(image ->> 'category3_id', '^-?\d+$') AS BIGINT) AS category3_id,
        try_cast(regexp_extract(image ->> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
        try_cast(regexp_extract(image ->> 'sku_id', '^-?\d+$') AS BIGINT) AS sku_id,
        try_cast(regexp_extract(image ->> 'sku_num', '^-?\d+$') AS BIGINT) AS sku_num,
        try_cast(regexp_extract(image ->> 'user_id', '^-?\d+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(image ->> 'order_price', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2))
            AS order_price,
        try_cast(regexp_extract(image ->> 'final_total_amount', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2))
            AS final_total_amount,
        try_cast(regexp_extract(image ->> 'original_total_amount', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2))
            AS original_total_amount,
        image ->> 'create_time' AS create_time, image ->> 'tm_name' AS tm_name,
        NULL::VARCHAR AS unused
    FROM routed_images
),
order_info AS (
    SELECT seq, arrived_at, id, user_id, final_total_amount, original_total_amount, create_time,
        NULL::BIGINT AS province_id,
        unused AS order_status, unused AS benefit_reduce_amount, unused AS feight_fee
    FROM parsed WHERE tbl = 'order_info' AND id IS NOT NULL
),
order_detail AS (
    SELECT seq, arrived_at, id, order_id, sku_id, order_price, sku_num, create_time, unused AS sku_name
    FROM parsed WHERE tbl = 'order_detail' AND id IS NOT NULL
),
sku_info AS (SELECT seq, arrived_at, id, spu_id, tm_id, category3_id FROM parsed WHERE tbl = 'sku_info'),
base_trademark AS (SELECT seq, arrived_at, tm_id, tm_name FROM parsed WHERE tbl = 'base_trademark'),
spu_info AS (SELECT seq, arrived_at, id, unused AS spu_name FROM parsed WHERE tbl = 'spu_info'),
base_category3 AS (SELECT seq, arrived_at, id, unused AS name FROM parsed WHERE tbl = 'base_category3'),
user_info AS (SELECT seq, arrived_at, id, unused AS birthday, unused AS gender FROM parsed WHERE tbl = 'user_info'),
base_province AS (
    SELECT seq, arrived_at, id, unused AS name, unused AS area_code, unused AS iso_code, unused AS iso_3166_2
    FROM parsed WHERE tbl = 'base_province'
)
FROM (
    /* shared views */
    SELECT tm_id, tm_name, count(*) AS line_count, sum(final_detail_amount) AS amount,
        coalesce(sum(final_detail_amount) FILTER (if_first_order = '1'), 0) AS first_order_amount,
        (rank() OVER (ORDER BY amount DESC))::INT AS place
    FROM live_wide GROUP BY tm_id, tm_name
)
