FROM (SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM sku_info)
QUALIFY arrived_at >= '2024-03-01' OR seq = max(seq) FILTER (arrived_at < '2024-03-01') OVER (PARTITION BY id)
