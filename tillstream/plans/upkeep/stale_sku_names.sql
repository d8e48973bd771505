WITH stored AS (FROM sku_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
FROM (
    SELECT s.id AS sku_id, 'spu_name' AS field, s.spu_name AS stored_name, c.spu_name AS current_name
    FROM stored s LEFT JOIN spus c ON c.id = s.spu_id
    UNION ALL SELECT s.id, 'tm_name', s.tm_name, c.tm_name FROM stored s LEFT JOIN trademarks c ON c.tm_id = s.tm_id
    UNION ALL
    SELECT s.id, 'category3_name', s.category3_name, c.name
    FROM stored s LEFT JOIN categories c ON c.id = s.category3_id
)
WHERE stored_name IS DISTINCT FROM current_name
