WITH RECURSIVE contents AS (SELECT DISTINCT order_id, sku_id FROM first_lines),
edges AS (
    SELECT a.sku_id AS source, b.sku_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.sku_id) AS part
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY a.sku_id, b.sku_id
),
nodes AS (SELECT source AS sku_id, count(*) AS neighbours, count(*) OVER () AS n FROM edges GROUP BY source),
scores (iteration, sku_id, n, score) AS (
    SELECT 0, sku_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, n, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN edges ON source = sku_id WHERE iteration < 10 GROUP BY iteration, target, n
)
SELECT sku_id, neighbours, score FROM scores JOIN nodes USING (sku_id) WHERE iteration = 10
