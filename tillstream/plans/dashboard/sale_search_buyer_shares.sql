WITH hits AS (
    SELECT dt, u.gender_name, floor((dt - u.born) / 365) AS years
    FROM sales LEFT JOIN users u ON u.id = user_id
    WHERE dt IS NOT NULL AND regexp_matches(sku_name, '[lL][aA][mM][pP]')
),
facets AS (
    SELECT dt, 'gender' AS facet, gender_name AS name FROM hits
    UNION ALL
    SELECT dt, 'age', CASE WHEN years < 20 THEN '20岁以下' WHEN years <= 30 THEN '20-30岁'
        WHEN years > 30 THEN '30岁以上' END
    FROM hits
)
SELECT dt, facet, name, count(*) AS value, count(*) / sum(count(*)) OVER (PARTITION BY dt, facet) AS share
FROM facets GROUP BY dt, facet, name
