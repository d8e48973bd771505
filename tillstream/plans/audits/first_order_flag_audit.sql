SELECT user_id, min(id) FILTER (if_first_order = '1') AS flagged_order_id,
    first(id ORDER BY created_at NULLS LAST, id) AS earliest_order_id
FROM order_facts WHERE user_id IS NOT NULL
GROUP BY user_id HAVING flagged_order_id <> earliest_order_id
