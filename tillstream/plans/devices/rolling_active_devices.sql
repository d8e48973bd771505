SELECT d.dt, count(DISTINCT mid) FILTER (a.dt = d.dt) AS active_1d,
    count(DISTINCT mid) FILTER (a.dt > d.dt - 7) AS active_7d,
    count(DISTINCT mid) AS active_30d, active_1d / active_30d AS stickiness
FROM (SELECT DISTINCT dt FROM actives) d JOIN actives a ON a.dt BETWEEN d.dt - 29 AND d.dt
GROUP BY d.dt
