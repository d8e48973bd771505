SELECT dt, count(*) FILTER (known_at < '2024-03-04') AS lines_before, count(*) AS lines_after, sum(gross) AS gross,
    lines_after > lines_before AS touched
FROM sales WHERE dt IS NOT NULL GROUP BY dt
