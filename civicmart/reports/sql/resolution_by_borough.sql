-- uses: dashboard_view
SELECT borough, count(*) AS requests, count(*) FILTER (is_resolved) AS resolved,
    avg(resolution_time_hours) AS avg_resolution_hours
FROM dashboard_view
GROUP BY borough
