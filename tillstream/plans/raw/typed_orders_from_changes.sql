WITH typed AS (
    SELECT seq,
        try_cast(regexp_extract(image ->> 'id', '^-?\d+$') AS BIGINT) AS id,
        try_cast(regexp_extract(image ->> 'province_id', '^-?\d+$') AS BIGINT) AS province_id,
        image ->> 'order_status' AS order_status,
        try_cast(regexp_extract(image ->> 'user_id', '^-?\d+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(image ->> 'final_total_amount', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2))
            AS final_total_amount,
        try_cast(regexp_extract(image ->> 'benefit_reduce_amount', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2))
            AS benefit_reduce_amount,
        try_cast(regexp_extract(image ->> 'original_total_amount', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2))
            AS original_total_amount,
        try_cast(regexp_extract(image ->> 'feight_fee', '^-?\d+(\.\d\d?0*)?$') AS DECIMAL(18, 2)) AS feight_fee,
        try_strptime(regexp_extract(image ->> 'create_time', '^\d{4}(.\d\d){5}$'), '%Y-%m-%d %H:%M:%S')
            AS create_time,
        image
    FROM routed_images WHERE tbl = 'order_info'
)
SELECT * EXCLUDE (image),
    array_to_string(list_sort([
        field FOR field IN json_keys(to_json(typed))
        IF (to_json(typed) ->> field) IS NULL AND (image ->> field) IS NOT NULL
    ]), ',') AS bad_fields,
    id IS NOT NULL AND bad_fields = '' AS accepted
FROM typed
