WITH cohorts AS (
    SELECT mid, min(dt) AS cohort_dt, count(*) OVER (PARTITION BY min(dt)) AS cohort_size FROM actives GROUP BY mid
)
SELECT cohort_dt, (dt - cohort_dt)::INT AS days_later, cohort_size, count(*) AS retained, count(*) / cohort_size AS rate
FROM actives JOIN cohorts USING (mid) GROUP BY cohort_dt, dt, cohort_size
