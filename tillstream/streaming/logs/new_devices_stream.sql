SELECT min(dt) AS dt, mid FROM actives WHERE dt IS NOT NULL GROUP BY mid
