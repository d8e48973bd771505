WITH active AS (
    SELECT s.dt, s.uid, bool_or(o.dt = s.dt) AS ordered, min(o.dt) AS first_dt
    FROM (SELECT DISTINCT dt, uid FROM starts WHERE uid <> '') s LEFT JOIN first_orders o ON o.user_id::VARCHAR = s.uid
    GROUP BY ALL
)
SELECT dt, count(*) AS active_users, count(*) FILTER (ordered) AS buyers,
    count(*) FILTER (first_dt = dt) AS first_buyers,
    buyers / active_users AS conversion
FROM active GROUP BY dt
