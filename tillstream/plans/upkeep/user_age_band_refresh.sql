SELECT id, stored_group, age,
    CASE WHEN age < 20 THEN '20岁及以下' WHEN age <= 30 THEN '21岁到30岁' ELSE '30岁以上' END AS age_group
FROM (SELECT id, age_group AS stored_group, floor((DATE '2024-12-31' - born) / 365)::INT AS age FROM users)
WHERE stored_group <> age_group
