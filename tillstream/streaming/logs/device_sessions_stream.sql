WITH device_events AS (
    SELECT mid, ts, bool_or(is_start) AS is_start,
        coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 30 * 60 * 1000, true) AS opens
    FROM logs WHERE mid IS NOT NULL AND ts IS NOT NULL GROUP BY mid, ts
)
SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count, count(*) FILTER (is_start) AS start_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY mid ORDER BY ts) AS session FROM device_events)
GROUP BY mid, session
