SELECT sku_id, gross, row_number() OVER falling AS place, sum(gross) OVER falling AS running_gross,
    running_gross / nullif(sum(gross) OVER (), 0) AS running_share
FROM (SELECT sku_id, sum(gross) AS gross FROM first_lines WHERE sku_id IS NOT NULL GROUP BY sku_id)
WINDOW falling AS (ORDER BY gross DESC, sku_id)
