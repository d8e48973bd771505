SELECT epoch_ms(floor(epoch_ms(known_at) / 5000)::BIGINT * 5000) AS stat_time, tm_id, tm_name,
    sum(final_detail_amount) AS amount
FROM live_wide GROUP BY ALL
