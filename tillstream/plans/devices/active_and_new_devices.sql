SELECT dt, count(*) AS active_devices, count(*) FILTER (is_new) AS new_devices,
    (sum(new_devices) OVER (ORDER BY dt))::BIGINT AS known_devices
FROM (SELECT dt, dt = min(dt) OVER (PARTITION BY mid) AS is_new FROM actives)
GROUP BY dt
