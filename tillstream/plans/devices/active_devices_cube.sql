SELECT dt, grouping(ar, ch, vc)::INT AS rolled, ar, ch, vc, count(*) AS devices
FROM actives GROUP BY dt, CUBE (ar, ch, vc)
