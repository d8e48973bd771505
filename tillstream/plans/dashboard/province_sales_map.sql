SELECT p.id AS province_id, p.name AS province_name, p.iso_3166_2, count(o.id) AS order_count,
    coalesce(sum(o.units), 0)::BIGINT AS units, coalesce(sum(o.final_total_amount), 0) AS amount
FROM provinces p
FULL JOIN (SELECT *, (SELECT sum(sku_num) FROM first_lines l WHERE l.order_id = f.id) AS units FROM first_orders f) o
    ON o.province_id = p.id
GROUP BY ALL
