SELECT tm_id, tm_name, sum(final_detail_amount) AS amount, (rank() OVER (ORDER BY amount DESC))::INT AS place
FROM live_wide WHERE known_at >= '2024-02-26' AND known_at < '2024-03-04'
GROUP BY tm_id, tm_name
