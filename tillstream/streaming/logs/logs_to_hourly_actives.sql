WITH first_starts AS (
    SELECT epoch_ms(ts)::DATE AS dt, strftime(epoch_ms(ts), '%H') AS hr
    FROM logs WHERE is_start AND mid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY seq) = 1
)
SELECT dt, hr, count(*) AS devices, (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_devices
FROM first_starts GROUP BY dt, hr
