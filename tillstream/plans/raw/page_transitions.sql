WITH page_views AS (
    SELECT DISTINCT mid, ts, doc ->> '$.page.name' AS page
    FROM logs WHERE mid IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
),
steps AS (
    SELECT page, lag(page) OVER device AS previous, ts - lag(ts) OVER device AS paused
    FROM page_views WINDOW device AS (PARTITION BY mid ORDER BY ts, page)
)
SELECT CASE WHEN paused <= 1800000 THEN previous END AS from_page, page AS to_page, count(*) AS views,
    avg(paused) FILTER (paused <= 1800000) / 1000 AS mean_seconds
FROM steps GROUP BY ALL
