SELECT dt, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_dt, count(*) AS devices,
    sum(devices) OVER (PARTITION BY dt ORDER BY arrival_dt) / sum(devices) OVER (PARTITION BY dt) AS complete_share
FROM actives GROUP BY dt, arrival_dt
