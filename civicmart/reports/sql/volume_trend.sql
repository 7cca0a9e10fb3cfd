-- uses: dashboard_view
WITH days AS (
    SELECT borough, CAST(unnest((
        SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY) FROM dashboard_view
    )) AS DATE) AS full_date
    FROM (SELECT DISTINCT borough FROM dashboard_view)
), counts AS (
    SELECT borough, full_date, count(unique_key) AS requests
    FROM days LEFT JOIN dashboard_view USING (borough, full_date)
    GROUP BY ALL
)
SELECT *, avg(requests) OVER (in_order ROWS 6 PRECEDING) AS avg_7d,
    requests - lag(requests, 7) OVER in_order AS week_change,
    (sum(requests) OVER in_order)::BIGINT AS running_total
FROM counts
WINDOW in_order AS (PARTITION BY borough ORDER BY full_date)
