WITH bought AS (
    SELECT tm_id, user_id, gross, u.gender_name, floor((dt - u.born) / 365) AS years
    FROM sales LEFT JOIN skus ON skus.id = sku_id LEFT JOIN users u ON u.id = user_id WHERE dt IS NOT NULL
)
SELECT tm_id,
    CASE WHEN years < 20 THEN '20岁及以下' WHEN years <= 30 THEN '21岁到30岁' WHEN years > 30 THEN '30岁以上' END
        AS user_age_group,
    gender_name AS user_gender, count(DISTINCT user_id) AS buyers, sum(gross) AS gross
FROM bought GROUP BY ALL
