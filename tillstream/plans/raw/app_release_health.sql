WITH facts AS (
    SELECT log_date, doc ->> '$.common.vc' AS vc, mid, is_start, (doc ->> '$.err') IS NOT NULL AS has_error,
        doc ->> '$.start.load_ms' AS load_text,
        CASE WHEN regexp_full_match(load_text, '-?\d+') THEN try_cast(load_text AS BIGINT) END AS load_ms
    FROM logs WHERE doc IS NOT NULL
)
SELECT log_date, vc, count(*) FILTER (is_start) AS starts, avg(load_ms) AS mean_load_ms,
    count(*) FILTER (has_error) AS errors, count(DISTINCT mid) AS devices,
    count(DISTINCT mid) FILTER (has_error) / nullif(devices, 0) AS failing_share
FROM facts GROUP BY log_date, vc
