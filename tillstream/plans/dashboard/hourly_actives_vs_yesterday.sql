SELECT hr, count(*) FILTER (dt = '2024-03-01') AS today, count(*) FILTER (dt = '2024-02-29') AS yesterday
FROM (SELECT printf('%02d', range) AS hr FROM range(24)) LEFT JOIN actives USING (hr)
GROUP BY hr
