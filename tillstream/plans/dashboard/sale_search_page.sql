SELECT s.id AS order_detail_id, order_id, user_id, sku_id, u.gender AS user_gender,
    floor((dt - u.born) / 365)::INT AS user_age, u.user_level, order_price AS sku_price, s.sku_name,
    k.tm_id AS sku_tm_id, dt, count(*) OVER () AS total
FROM sales s LEFT JOIN users u ON u.id = user_id LEFT JOIN skus k ON k.id = sku_id
WHERE dt = '2024-03-01' AND regexp_matches(s.sku_name, '[lL][aA][mM][pP]')
ORDER BY s.id LIMIT 10 OFFSET 10
