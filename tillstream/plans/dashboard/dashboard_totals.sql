SELECT 'dau' AS id, '新增日活' AS name, count(*)::DECIMAL(38, 2) AS value FROM actives WHERE dt = '2024-03-01'
UNION ALL
SELECT 'new_mid', '新增设备', count(*) FROM (SELECT mid FROM actives GROUP BY mid HAVING min(dt) = '2024-03-01')
UNION ALL
SELECT 'order_amount', '新增交易额', coalesce(sum(final_total_amount), 0) FROM sales WHERE is_live AND dt = '2024-03-01'
