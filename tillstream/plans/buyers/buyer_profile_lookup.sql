SELECT id, user_level, birthday, gender,
    EXISTS (FROM first_orders o WHERE o.user_id = u.id AND o.dt < '2024-03-01') AS consumed_before
FROM users u WHERE id IN (SELECT user_id FROM first_orders WHERE dt = '2024-03-01')
