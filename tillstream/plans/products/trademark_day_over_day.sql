WITH daily AS (
    SELECT dt, tm_id, sum(gross) AS gross
    FROM sales LEFT JOIN skus ON skus.id = sku_id WHERE dt IS NOT NULL GROUP BY ALL
)
SELECT d.dt, d.tm_id, d.gross, coalesce(b.gross, 0) AS gross_before, d.gross / nullif(b.gross, 0) AS ratio,
    d.gross / nullif(sum(d.gross) OVER (PARTITION BY d.dt), 0) AS share,
    (rank() OVER (PARTITION BY d.dt ORDER BY d.gross DESC))::INT AS place
FROM daily d LEFT JOIN daily b ON b.dt = d.dt - 1 AND b.tm_id IS NOT DISTINCT FROM d.tm_id
