WITH gaps AS (
    SELECT l.gross, abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) / 1000000 AS gap
    FROM first_lines l JOIN first_orders o ON o.id = l.order_id
),
caught AS (
    SELECT window_seconds, count(gap) AS line_count, coalesce(sum(gross), 0) AS gross
    FROM unnest([5, 30, 100, 600, 3600, 86400]) AS windows(window_seconds) LEFT JOIN gaps ON gap <= window_seconds
    GROUP BY window_seconds
)
SELECT *, line_count / nullif((SELECT count(*) FROM gaps), 0) AS line_share,
    gross::DOUBLE / nullif((SELECT sum(gross) FROM gaps), 0)::DOUBLE AS gross_share
FROM caught
