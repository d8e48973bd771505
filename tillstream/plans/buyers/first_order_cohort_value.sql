WITH weekly AS (
    SELECT user_id, final_total_amount, date_trunc('week', dt)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM first_orders WHERE dt IS NOT NULL AND user_id IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size, count(DISTINCT user_id) AS buyers,
    coalesce(sum(final_total_amount), 0) AS amount,
    sum(amount) OVER (PARTITION BY cohort_week ORDER BY week) / cohort_size AS value_per_user
FROM weekly JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
