WITH hourly AS (
    SELECT date_trunc('hour', try_strptime(l.create_time, '%Y-%m-%d %H:%M:%S')) AS hour_start, s.tm_id,
        sum(gross) AS gross
    FROM first_lines l JOIN skus s ON s.id = l.sku_id
    WHERE s.tm_id IS NOT NULL AND regexp_full_match(l.create_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY gross DESC, tm_id))::INT AS place, tm_id,
    tm_name, gross
FROM hourly LEFT JOIN trademarks USING (tm_id)
WHERE hour_start IS NOT NULL QUALIFY place <= 5
