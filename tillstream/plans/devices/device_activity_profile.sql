WITH streaks AS (
    SELECT mid, count(*)::INT AS longest_streak, min(dt) AS streak_start
    FROM (SELECT mid, dt, dt - (row_number() OVER (PARTITION BY mid ORDER BY dt))::INT AS run FROM actives)
    GROUP BY mid, run
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY longest_streak DESC, streak_start) = 1
)
SELECT mid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt)::INT AS active_days, longest_streak,
    streak_start, first(ch ORDER BY ts, seq) AS first_ch, last(vc ORDER BY ts, seq) AS last_vc
FROM starts JOIN streaks USING (mid) GROUP BY mid, longest_streak, streak_start
