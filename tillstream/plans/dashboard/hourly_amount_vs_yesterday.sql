WITH wide AS (
    SELECT dt, strftime(created_at, '%H') AS hr, final_total_amount AS amount,
        row_number() OVER (PARTITION BY order_id) = 1 AS once
    FROM sales WHERE is_live
)
SELECT hr, coalesce(sum(amount) FILTER (dt = '2024-03-01'), 0) AS today,
    coalesce(sum(amount) FILTER (dt = '2024-02-29'), 0) AS yesterday,
    coalesce(sum(amount) FILTER (dt = '2024-03-01' AND once), 0) AS today_once,
    coalesce(sum(amount) FILTER (dt = '2024-02-29' AND once), 0) AS yesterday_once
FROM (SELECT printf('%02d', range) AS hr FROM range(24)) LEFT JOIN wide USING (hr)
GROUP BY hr
