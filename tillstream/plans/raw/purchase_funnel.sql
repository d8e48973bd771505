WITH RECURSIVE funnel_events AS MATERIALIZED (
    SELECT try_cast(regexp_extract(who, '^-?\d+$') AS BIGINT) AS user_id, millis, epoch_ms(millis)::DATE AS dt, step
    FROM (
        SELECT doc ->> '$.common.uid' AS who, ts AS millis,
            unnest([if(is_start, 1, NULL), CASE doc ->> '$.page.name' WHEN 'product' THEN 2 WHEN 'cart' THEN 3 END])
                AS step
        FROM logs
        UNION ALL
        SELECT image ->> 'user_id', ts * 1000,
            unnest([if(kind = 'insert', 4, NULL), if((image ->> 'order_status') = 'PAID', 5, NULL)])
        FROM images WHERE feed = 'object' AND tbl = 'order_info' AND kind IN ('insert', 'update')
    )
    WHERE user_id IS NOT NULL AND millis IS NOT NULL
),
paths AS (
    FROM funnel_events WHERE step = 1
    UNION
    SELECT e.* FROM paths p JOIN funnel_events e USING (user_id, dt) WHERE e.step = p.step + 1 AND e.millis >= p.millis
)
SELECT dt, step, users, users / nullif(lag(users) OVER (PARTITION BY dt ORDER BY step), 0) AS rate
FROM (
    SELECT dt, step, count(DISTINCT user_id) AS users
    FROM (SELECT DISTINCT dt, unnest([1, 2, 3, 4, 5]) AS step FROM paths) LEFT JOIN paths USING (dt, step)
    GROUP BY ALL
)
