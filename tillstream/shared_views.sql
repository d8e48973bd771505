-- Views that the SQL definitions of all queries may use. Timestamps are UTC without a zone.
WITH
first_orders AS (
    SELECT *, created_at::DATE AS dt
    FROM (
        SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrived,
            CASE WHEN regexp_full_match(create_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS created_at
        FROM order_info
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
    )
),
first_lines AS (
    SELECT *, coalesce(sku_num * order_price::DECIMAL(38, 2), 0) AS gross
    FROM order_detail
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
sales AS (
    SELECT l.* EXCLUDE (create_time), o.* EXCLUDE (id, seq, arrived_at, arrived),
        make_timestamp(epoch_us(greatest(l.arrived_at, o.arrived_at))) AS known_at,
        abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 100000000 AS is_live
    FROM first_lines l JOIN first_orders o ON o.id = l.order_id
),

user_versions AS (
    SELECT *, CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name,
        floor((make_timestamp(epoch_us(arrived_at))::DATE - born) / 365) AS age,
        CASE WHEN age < 20 THEN '20岁及以下' WHEN age <= 30 THEN '21岁到30岁' WHEN age > 30 THEN '30岁以上' END
            AS age_group
    FROM (
        SELECT *, CASE WHEN regexp_full_match(birthday, '\d{4}-\d\d-\d\d') THEN try_cast(birthday AS DATE) END AS born
        FROM user_info
    )
),
sku_versions AS (
    SELECT s.*,
        (SELECT name FROM base_category3 c WHERE c.id = s.category3_id AND c.arrived_at <= s.arrived_at
            ORDER BY c.seq DESC LIMIT 1) AS category3_name,
        (SELECT spu_name FROM spu_info p WHERE p.id = s.spu_id AND p.arrived_at <= s.arrived_at
            ORDER BY p.seq DESC LIMIT 1) AS spu_name,
        (SELECT tm_name FROM base_trademark t WHERE t.tm_id = s.tm_id AND t.arrived_at <= s.arrived_at
            ORDER BY t.seq DESC LIMIT 1) AS tm_name
    FROM sku_info s
),
users AS (FROM user_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
skus AS (FROM sku_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
spus AS (FROM spu_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
trademarks AS (FROM base_trademark QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1),
categories AS (FROM base_category3 QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
provinces AS (FROM base_province QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),

order_facts AS (
    SELECT o.*, p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
        p.iso_3166_2 AS province_iso_3166_2, u.age_group AS user_age_group, u.gender_name AS user_gender
    FROM (
        SELECT *, CASE WHEN user_id IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY user_id ORDER BY floor(epoch_ms(arrived_at) / 5000), created_at NULLS LAST, id
        ) THEN '1' ELSE '0' END AS if_first_order
        FROM first_orders
    ) o
    LEFT JOIN base_province p ON p.id = o.province_id AND p.arrived_at <= o.arrived_at
    LEFT JOIN user_versions u ON u.id = o.user_id AND u.arrived_at <= o.arrived_at
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.seq DESC, u.seq DESC) = 1
),
line_facts AS (
    SELECT l.*, s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
    FROM order_detail l LEFT JOIN sku_versions s ON s.id = l.sku_id AND s.arrived_at <= l.arrived_at
    QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY s.seq DESC) = 1
),

-- The payment split in cents, walking through each order line by line. 'live' is the live rule on the lines of the
-- live join, 'live_on_all' that rule on all lines, and 'balanced' the rule that adds up.
split_steps AS (
    SELECT split, order_id, id, seq, gross, (coalesce(final_total_amount, 0) * 100::HUGEINT)::HUGEINT AS payment,
        (coalesce(original_total_amount, 0) * 100::HUGEINT)::HUGEINT AS original,
        sum(gross) OVER (PARTITION BY split, order_id ORDER BY seq) AS running_gross,
        running_gross * 100 = CASE WHEN split = 'balanced' THEN original ELSE payment END AS took_remainder,
        2 * (gross * 100)::HUGEINT * payment * sign(original) + abs(original) AS dividend,
        nullif(2 * abs(original), 0) AS divisor,
        coalesce((dividend - (dividend % divisor + divisor) % divisor) // divisor, 0) AS proportional
    FROM (SELECT *, unnest(['live', 'live_on_all', 'balanced']) AS split FROM sales)
    WHERE is_live OR split <> 'live'
),
shares AS (
    SELECT split, order_id, id, gross, running_gross, took_remainder,
        (if(took_remainder, payment - paid_before, proportional)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
            AS final_detail_amount
    FROM (
        SELECT *, coalesce(list_reduce(
            list({'closes': took_remainder, 'paid': CASE WHEN took_remainder THEN payment ELSE proportional END})
                OVER (PARTITION BY split, order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            lambda total, step: {'closes': false, 'paid': step.paid + CASE WHEN step.closes THEN 0 ELSE total.paid END}
        ).paid, 0) AS paid_before
        FROM split_steps
    )
),
live_wide AS (
    SELECT s.id AS order_detail_id, s.order_id, s.order_status, s.create_time, s.user_id, s.sku_id,
        s.order_price AS sku_price, s.sku_num, s.sku_name, s.benefit_reduce_amount, s.original_total_amount,
        s.feight_fee, s.final_total_amount, h.final_detail_amount, o.if_first_order, o.province_name,
        o.province_area_code, o.user_age_group, o.user_gender, s.dt, l.spu_id, l.tm_id, l.category3_id, l.spu_name,
        l.tm_name, l.category3_name, s.known_at
    FROM sales s
    JOIN shares h ON h.id = s.id AND h.split = 'live'
    JOIN order_facts o ON o.id = s.order_id
    JOIN line_facts l ON l.seq = s.seq
),

starts AS (
    SELECT seq, arrived_at, common.mid, common.uid, common.ar, common.ch, common.vc, ts,
        epoch_ms(ts)::DATE AS dt, strftime(epoch_ms(ts), '%H') AS hr
    FROM start_log WHERE ts IS NOT NULL
),
actives AS (FROM starts WHERE mid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY seq) = 1),

-- Raw messages with their body as ``doc`` if it is a JSON object.
logs AS (
    SELECT *, coalesce(json_type(doc, '$.start') <> 'NULL', false) AS is_start,
        CASE WHEN json_type(doc, '$.common.mid') = 'VARCHAR' THEN doc ->> '$.common.mid' END AS mid,
        CASE WHEN regexp_full_match(doc ->> '$.ts', '-?\d+') THEN try_cast(doc ->> '$.ts' AS BIGINT) END AS ts
    FROM (
        SELECT DISTINCT seq, make_timestamp(epoch_us(arrived_at))::DATE AS log_date,
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
        FROM app_log
    )
),
change_messages AS (
    SELECT *, doc ->> '$.table' AS tbl, doc ->> '$.type' AS kind,
        CASE WHEN regexp_full_match(doc ->> '$.ts', '-?\d+') THEN try_cast(doc ->> '$.ts' AS BIGINT) END AS ts
    FROM (
        SELECT feed, seq, arrived_at, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
        FROM (SELECT 'object' AS feed, * FROM cdc_object_feed UNION ALL SELECT 'array', * FROM cdc_array_feed)
    )
    WHERE json_type(doc, '$.table') = 'VARCHAR'
),
images AS (
    SELECT *, image ->> CASE WHEN lower(tbl) = 'base_trademark' THEN '$.tm_id' ELSE '$.id' END AS row_key,
        coalesce(len(json_keys(image)) > 0, false) AS is_filled
    FROM (
        SELECT * EXCLUDE (doc), 0 AS pos, doc -> '$.data' AS image FROM change_messages WHERE feed = 'object'
        UNION ALL
        SELECT * EXCLUDE (doc), unnest(range(json_array_length(doc, '$.data')::BIGINT))::INT, unnest(doc -> '$.data[*]')
        FROM change_messages WHERE feed = 'array' AND json_type(doc, '$.data') = 'ARRAY'
    )
),
routed_images AS (
    FROM images
    WHERE feed = 'object' AND is_filled AND kind IS DISTINCT FROM 'delete' AND (
        tbl IN ('order_detail', 'base_province', 'user_info', 'base_category3', 'base_trademark',
            'spu_info', 'sku_info')
        OR (tbl = 'order_info' AND kind = 'insert')
    )
),
changes AS (
    SELECT *, lower(tbl) AS table_name, replace(lower(kind), 'bootstrap-', '') AS op,
        CASE WHEN regexp_full_match(row_key, '-?\d+') THEN try_cast(row_key AS BIGINT) END AS row_id
    FROM images WHERE is_filled AND lower(kind) IN ('insert', 'bootstrap-insert', 'update', 'delete')
)
