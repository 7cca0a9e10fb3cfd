-- uses: dashboard_view
WITH groups AS (
    SELECT agency, complaint_type, count(*) AS n, list_sort(list(resolution_time_hours)) AS hours
    FROM dashboard_view WHERE resolution_time_hours >= 0 GROUP BY ALL
)
SELECT agency, complaint_type, n AS resolved, hours[(50 * n + 99) // 100] AS p50_hours,
    hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours,
    hours[n] AS max_hours
FROM groups
